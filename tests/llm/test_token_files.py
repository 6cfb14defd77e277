"""Token files against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
from odd_texts import ODD, documents, prose
from tokenizers import Tokenizer

from releaselens.llm.token_files import read_token_files, write_token_files


def test_files_hold_what_the_tokenizer_gives_for_whole_texts(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *(prose(n, n) for n in (1, 50, 900))]
    folder = f"{scratch}/tokens"
    write_token_files(documents(spark, texts).repartition(3), folder, path, end_id=2)
    rows = sorted(read_token_files(spark, folder).collect())
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.tokens == ids, text
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_null_and_repeated_ids_and_no_rows(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a b"), (7, "c"), (7, "c"), (7, "d e f")], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/some", path, end_id=2)
    rows = read_token_files(spark, f"{scratch}/some").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 7, 7, 7]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    write_token_files(docs.limit(0), f"{scratch}/none", path, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
