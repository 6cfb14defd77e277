"""From raw documents to training data: good texts, without boilerplate, copies or benchmarks, as pieces.

Each stage takes (spark, docs, tables_dir), docs being what the stage before it kept, and returns documents
with the same columns; the last returns their encoded form.

Extra columns of any name are kept up to the last stage.  A document whose text is null or empty is rejected by
the first stage, as are all if there is nothing good about them.  Of rows equal in id and text one stays.
Without labels or benchmark items the stages that use them keep every document with a word, and no documents
give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselens.llm.decontaminate import without_benchmark_documents
from releaselens.llm.line_templates import drop_recurring_lines
from releaselens.llm.neighbour_vote import good_documents
from releaselens.llm.piece_sampling import with_decoded_text, with_sampled_pieces
from releaselens.llm.shingle_join import one_of_each
from releaselens.llm.stored import unused
from releaselens.sources.storage import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a vote of labelled neighbours calls bad."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that another document has too, and documents of which nothing is left."""
    dropped = unused(docs, "dropped")
    cleaned = drop_recurring_lines(docs, dropped_col=dropped)
    left = (F.col(dropped) == 0) | (F.trim(F.translate("text", "\n", " ")) != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).drop(dropped)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(docs, percent=80, size=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return without_benchmark_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sampled segmentation of each text, and the text that it decodes to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = with_sampled_pieces(docs.select("doc_id", "text"), model)
    return with_decoded_text(encoded, model, into="text").select("doc_id", "pieces", "text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the stored documents, each from what the one before it wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
