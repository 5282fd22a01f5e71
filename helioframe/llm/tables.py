"""The corpus tables and their declared schemas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from helioframe.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    optional=("lang", "source", "n_chars"),
)
LABELS = Table(
    "labels", "doc_id bigint, quality int, toxic int", optional=("quality", "toxic")
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
EMBEDDINGS = Table(
    "embeddings",
    "vec_id bigint, embedding array<float>, label int",
    optional=("label",),
)
PAGES = Table("pages", "page_id bigint, url string, html string")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from classifier training. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
