"""DuckDB queries over the corpus tables, covering the plan results that can be expressed in SQL."""

from importlib.resources import files

ADD_ONE_SCORES = (
    files(__name__).joinpath("add_one_scores.sql").read_text(encoding="utf-8")
)
BASE_STATISTICS = (
    files(__name__).joinpath("base_statistics.sql").read_text(encoding="utf-8")
)
HARD_NEGATIVES = (
    files(__name__).joinpath("hard_negatives.sql").read_text(encoding="utf-8")
)
SOURCE_DIVERGENCE = (
    files(__name__).joinpath("source_divergence.sql").read_text(encoding="utf-8")
)
SOURCE_TARGETS = (
    files(__name__).joinpath("source_targets.sql").read_text(encoding="utf-8")
)
