"""Jobs over the stored tables: `documents`, `pages`, `benchmark` and `labels`.

Each takes a session and the folder of the tables and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselens.llm.chat_parts import format_conversations, formatted_text, read_turns, text_only, trained_text
from releaselens.llm.decontaminate import items_found, with_benchmark_places, words_hit
from releaselens.llm.host_rules import MEASURES, host_verdicts
from releaselens.llm.licenses import with_licenses
from releaselens.llm.line_templates import drop_recurring_lines
from releaselens.llm.manifest import folded_root, proof_digest, row_digest, with_proofs
from releaselens.llm.neighbour_vote import GOOD, fit_quality_model, with_quality_score
from releaselens.llm.piece_sampling import with_decoded_text, with_sampled_pieces
from releaselens.llm.shingle_join import similar_documents
from releaselens.llm.suffix_tree import score_documents
from releaselens.llm.token_files import read_token_files, write_token_files
from releaselens.llm.web_archive import read_archive, write_archive
from releaselens.llm.whitening import fit_whitening, identity_error, whitened
from releaselens.sources.storage import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = run_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder, with_tokens=False)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and accepted license templates of every document."""
    found = with_licenses(_table(spark, tables_dir, "documents"))
    labels = F.array_sort(F.array_union("license.names", "license.templates"))
    return found.select(
        "doc_id",
        "license.n_words",
        F.col("license.n_names").alias("n_base"),
        F.col("license.first").alias("first_word"),
        F.col("license.last").alias("last_word"),
        F.array_join("license.names", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "license.score",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = with_benchmark_places(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    places = F.col("benchmark.places")
    items = items_found(places)
    return found.select(
        "doc_id",
        F.col("benchmark.n_words").cast("long").alias("n_words"),
        words_hit(places).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(places) > 0).alias("contaminated"),
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document and whether it and its host pass."""
    judged = host_verdicts(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "failed", "host_rate")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC files and list what their index leads to."""
    folder = run_dir(spark, "web_archive")
    write_archive(_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = with_quality_score(docs.select("doc_id", "text"), model, into="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template another document has too."""
    return drop_recurring_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = with_decoded_text(with_sampled_pieces(docs, model), model)
    same = F.col("decoded") == F.col("text")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), same.alias("lossless"), "pieces")


def suffix_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document's text, learned from six sevenths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(_table(spark, tables_dir, "documents"), held_out)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document among those that share nine tenths of their three-word shingles."""
    found = similar_documents(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts, and describe each by what is read back from its formatted form."""
    chats = format_conversations(turns, text_only("text"))
    read = chats.select("conv_id", "attached_tokens", formatted_text().alias("text"), trained_text().alias("trained"))
    read = read.withColumn("turns", read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(t["parts"]["text"], ""), F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "attached_tokens",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the main components of all, with unit variance, and how well that succeeded."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    found = vectors.withColumn("result", whitened(vectors, model)).where("result IS NOT NULL")
    error = identity_error(found.select("result.whitened"), "whitened", model)
    shares = F.array(*map(F.lit, model.explained.tolist()))
    return found.select("vec_id", "result.deviation", F.posexplode("result.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def verified_documents(docs: DataFrame) -> DataFrame:
    """Build the manifest of documents and check each one's `delivered_text` against it."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    docs = docs.withColumn("delivered", row_digest([*fields, "delivered_text"]))
    proofs = with_proofs(docs, row_digest([*fields, "text"]), keep=["doc_id", "delivered"])
    checked = proofs.withColumn("folded_root", folded_root("row.delivered"))
    return checked.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
