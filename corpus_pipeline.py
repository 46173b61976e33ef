"""From raw documents to token files: the stages that prepare a training corpus.

``STAGES`` names the stages in order. Each function takes the session, the
documents that the previous stage kept and the folder of the tables, and
returns what is left; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import queries as Q
from encore.llm.decontamination import drop_contaminated
from encore.llm.jaccard_join import drop_near_duplicates
from encore.llm.mixing import take_mix
from encore.llm.quality import drop_low_quality
from encore.llm.staging import scratch, staged
from encore.llm.token_output import read_token_index, write_token_ids
from encore.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, Q.quality_model(spark, sf_dir, docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark text."""
    return drop_contaminated(docs, Q.table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, described from the files."""
    path = run_dir(spark, "corpus-token-ids")
    write_token_ids(docs, path, Q.tokenizer_file(), Q.END_ID)
    return read_token_index(spark, path)


STAGES = [
    ("quality classifier", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it.

    Only the token files stay: a stage's own tables are removed once its result is
    written, and the results of all stages at the end.
    """
    docs = Q.table(spark, sf_dir, "documents")
    with scratch(spark) as results:
        for name, stage in STAGES[:-1]:
            with scratch(spark) as tables:
                docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
                results.append(tables.pop())  # the next stage reads it
        return STAGES[-1][1](spark, docs, sf_dir)
