"""Quality rules judged by host: a host whose documents keep failing is dropped as a whole.

Every document is held against a few rules.  Failures are summed by host, and each host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to the hosts' own rates, so that a host with
few documents isn't condemned for one of them.  The verdict then goes back to the host's documents.

A document is kept if it passes the rules itself and its host is not condemned.

A null or empty text has no words and fails.  Documents without a host are judged as one host.  Equal rows
get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.llm.words import text_blocks
from releaselens.sources.storage import shared_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows
MAX_SYMBOLS = 0.1  # symbols for each word
MAX_DUP_LINES = 0.3  # repeated lines for each line with a word
WORD_CHARS = (2.0, 15.0)  # mean length of words
CONDEMNED = 0.6  # shrunken failure rate from which a host's documents are all dropped


def text_measures(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The MEASURES of a text, and its number of lines with a word."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        blocks = text_blocks(pa.RecordBatch.from_arrays([batch], ["text"]), "text")
        rows = [text_measures(t) for b in blocks for t in b.column("text").to_pylist()]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 6
        yield pa.StructArray.from_arrays(columns, [*MEASURES, "n_lines"])


def host_rates(judged: DataFrame) -> DataFrame:
    """Each host's documents, failures and shrunken failure rate.

    The prior's mean is the rate over all documents; its weight, in documents, comes from how far the hosts'
    rates spread beyond what chance explains.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    totals = hosts.agg(
        F.sum("n").alias("all_n"),
        F.sum("bad").alias("all_bad"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n") * rate * rate).alias("squares"),
    )
    mean = F.col("all_bad") / F.col("all_n")
    within = mean * (1 - mean)
    between = (F.col("squares") / F.col("all_n") - mean * mean) - within * (F.col("hosts") - 1) / F.col("all_n")
    weight = F.when(between > 0, F.greatest(within / between - 1, F.lit(1.0))).otherwise(F.col("all_n"))
    prior = totals.select(mean.alias("mean"), weight.cast("double").alias("weight"))  # one row
    shrunk = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.join(F.broadcast(prior), how="inner").select("host", "n", "bad", shrunk.alias("host_rate"))


def host_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Per document: doc_id, the measures, base_failed, failed, host_rate and kept.

    `base_failed` is for texts of under 50 words and those more than half of whose words are repeated.
    `failed` adds the other rules.  The measures are kept in the shared folder, so that the
    texts are read once for both the sums by host and the result.
    """
    shared_dir(docs.sparkSession)  # checkpoints go there
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    others = (
        (F.col("n_symbols") > MAX_SYMBOLS * words)
        | (F.col("n_dup_lines") > MAX_DUP_LINES * lines)
        | ~(F.col("word_chars") / words).between(*WORD_CHARS)
    )
    measure = F.arrow_udf(_measure, "struct<" + ",".join(f"{m}:long" for m in [*MEASURES, "n_lines"]) + ">")
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), measure(text_col).alias("m"))
    judged = (
        measured.select("doc_id", "host", "m.*")
        .withColumn("base_failed", base)
        .withColumn("failed", F.col("base_failed") | others)
        .checkpoint()
    )
    rates = host_rates(judged).select(F.col("host").alias("_host"), "host_rate")
    kept = ~F.col("failed") & (F.col("host_rate") < CONDEMNED)
    return judged.join(rates, F.col("host").eqNullSafe(F.col("_host"))).select(
        "doc_id", *MEASURES, "base_failed", "failed", "host_rate", kept.alias("kept")
    )
