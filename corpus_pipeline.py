"""The corpus pipeline: from raw documents to a training mixture, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import sample_mixture
from quarry.llm.near_duplicates import keep_one_of_each_class
from quarry.llm.personal_data import redact_documents
from quarry.llm.quality import keep_good_documents
from quarry.session import stored
from quarry.sources.tables import read_table

#: Each function takes (spark, docs, data_dir) and returns the documents that go on.
STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_documents),
    ("mixture", sample_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the documents through all stages.  Each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
