"""Predefined jobs over the corpus tables. Each takes a SparkSession and the data directory, and runs one operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe_codec import build_lexicon, decode, encode
from millrace.llm.divergence import source_divergence
from millrace.llm.embedding_duplicates import embedding_duplicate_groups
from millrace.llm.hard_negatives import mine_hard_negatives
from millrace.llm.inputs import load_default_vocabulary, read_documents, read_table
from millrace.llm.language_id import identify_languages, train_language_profiles
from millrace.llm.lm_scoring import score_documents, train_language_model
from millrace.llm.mixing import plan_mix
from millrace.llm.near_duplicates import near_duplicate_groups
from millrace.llm.page_outcomes import label_page_quality
from millrace.llm.quality import score_quality, train_quality_model
from millrace.llm.quality_rules import apply_quality_rules, train_quality_rules
from millrace.llm.text_statistics import with_text_statistics
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from millrace.sources.storage import materialize

CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3
MIX = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(read_documents(spark, sf_dir), load_default_vocabulary())
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. One fifth of the labels are held out for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the corpus size, capped at two epochs."""
    return plan_mix(read_documents(spark, sf_dir), **MIX).shares()


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the count-based and neural models. One seventh is held out."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to its host's reputation."""
    pages = read_table(spark, sf_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_page_quality(pages), URL_RULES
    ).drop("url")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's primary language and language spans. One quarter is held out for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, train_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return near_duplicate_groups(read_documents(spark, sf_dir), threshold=0.85)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    docs = read_documents(spark, sf_dir)
    vocabulary = load_default_vocabulary()
    encoded = encode(docs, build_lexicon(docs, vocabulary), packed=True)
    return decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's match count and duplicate group at a cosine similarity threshold of 0.9."""
    return embedding_duplicate_groups(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine training triplets from the labelled embeddings."""
    return negatives_for_every_hundredth(read_table(spark, sf_dir, "embeddings"))


def negatives_for_every_hundredth(embeddings: DataFrame) -> DataFrame:
    """For each of an anchor's top five positives, mine the top ten negatives with 30-90% of that positive's score."""
    return mine_hard_negatives(
        embeddings,
        F.col("vec_id") % 100 == 0,
        positives=5,
        negatives=10,
        percents=(30, 90),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, learned-rule verdict and drop reason. One fifth of the labels are held out."""
    doc_stats = materialize(
        with_text_statistics(
            read_documents(spark, sf_dir).select("doc_id", "text")
        ).drop("text")
    )
    held_out = _in_fold(0, of=5)
    rules = train_quality_rules(
        doc_stats, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = apply_quality_rules(doc_stats, rules)
    return verdicts.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "score",
        "reason",
        held_out.alias("held_out")
    )


def source_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise term divergence between sources per language, with each side's ten most distinctive terms."""
    return source_divergence(
        read_documents(spark, sf_dir), min_documents=10, smoothing=2, top_terms=10
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
