"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last return a documents DataFrame.

Every stage processes the full text regardless of length, drops input columns outside the document schema, and returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe_codec import build_lexicon, encode
from millrace.llm.inputs import load_default_vocabulary, read_documents, read_table
from millrace.llm.language_id import identify_languages, train_language_profiles
from millrace.llm.mixing import plan_mix
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.plans import MIN_QUALITY, MIX
from millrace.llm.quality import score_quality, train_quality_model
from millrace.sources.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. With no labels, all rows are kept.

    The score depends only on the text, so duplicate rows get the same result. Null text is scored as an empty string.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model)
        .where(F.col("score") >= MIN_QUALITY)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one corpus language. Text with no letters is dropped.

    Language profiles are trained on ``lang``, which passes through unchanged. Documents with a null ``lang`` are scored
    normally, but if it is null everywhere there are no profiles and the result is empty. Duplicate rows get the same
    result.
    """
    scored_df = identify_languages(docs, train_language_profiles(docs))
    return scored_df.where(F.col("score") >= MIN_LANGUAGE_SHARE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID from each near-duplicate cluster.

    Documents with no words are all kept. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), threshold=0.8, shingle_words=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count.

    Upsampled documents keep their ID. The document that crosses a source's budget is truncated and its ``n_chars``
    is updated.
    """
    mixed_df = plan_mix(docs.select(*DOCUMENT_COLUMNS), **MIX).documents()
    n_chars = F.when(F.col("is_cut"), F.length("text")).otherwise(F.col("n_chars"))
    return mixed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs and a round-trip check for every row, including duplicates. Null text produces no tokens."""
    encoded_df = encode(
        docs, build_lexicon(docs, load_default_vocabulary()), round_trip=True
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
