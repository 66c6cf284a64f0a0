"""From raw documents to packed training sequences, stage by stage."""

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import jaccard, mixing, packing, repeats, toxicity
from logloom.sources.tables import load_table, scratch_path

#: Each stage takes (spark, docs, sf_dir) and works on what the one before kept.
STAGES = [
    ("drop toxic documents", toxicity.without_toxic),
    ("keep one of near duplicates", jaccard.one_of_each),
    ("cut repeated passages", repeats.documents_without_repeats),
    ("mix sources", mixing.mixed_documents),
    ("pack sequences", packing.packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each result is written to the shared work folder."""
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
