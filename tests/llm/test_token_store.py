"""Test stored token IDs against direct tokenization of each full text."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import plans
from rowtide.llm.encoder import Encoder, shared_encoder
from rowtide.llm.token_store import write_tokens
from tests.llm.corpus import documents, edge_case_rows, random_text

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL = str(FOLDER / plans.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(BYTE_LEVEL)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　aé한😀1.'",
    "  ",
    " a",
    "'s",
    "<|endoftext|>",
]


def expected_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, plans.END_ID]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(texts):
    actual = shared_encoder(BYTE_LEVEL).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        expected_ids(text)[:-1] for text in texts
    ]


def test_non_byte_level_tokenizer_encodes_unsplit_text():
    path = str(FOLDER / "word_bpe_49k.json")
    text = "Two  WORDS,\nand more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode([text.encode()])[0].tolist() == expected


@pytest.fixture(scope="module")
def rows():
    return [*edge_case_rows(), *((800 - n, random_text(n, 60)) for n in range(800))]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("with space") / "tokens")
    return write_tokens(
        documents(spark, rows), target, BYTE_LEVEL, plans.END_ID, file_bytes=20_000
    )


def test_files_contain_all_rows_sorted_by_doc_id(store, rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    token_arrays = [np.array(expected_ids(text), "<u4") for _, text in sorted_rows]
    starts = accumulate(map(len, token_arrays), initial=0)
    entries = zip(sorted_rows, starts, token_arrays)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in entries
    ]
    assert (
        list(map(tuple, plans.token_checksums(store).orderBy("start").collect()))
        == expected
    )
    locations = store.index().orderBy("start").select("file", "offset").collect()
    assert locations == sorted(locations) and len({file for file, _ in locations}) > 4


def test_skewed_doc_id_is_split_across_tasks_in_text_order(spark, uncoalesced):
    texts = [
        random_text(n, 60, language)
        for n in range(100)
        for language in ("en", "de", "ru")
    ]
    store = plans.store_tokens(documents(spark, [(None, text) for text in texts]))
    stored = plans.token_checksums(store).orderBy("start").collect()
    expected = [
        zlib.crc32(np.array(expected_ids(text), "<u4")) for text in sorted(texts)
    ]
    assert [row["ids_crc32"] for row in stored] == expected
    rows_per_file = store.index().groupBy("file").count().collect()
    assert max(count for _, count in rows_per_file) < len(texts) / 8


def test_reads_single_document_from_its_own_zstd_frame(store):
    entry_df = store.index().filter("doc_id = 700")
    ids = np.frombuffer(store.read(entry_df).first()["ids"], "<u4")
    assert ids.tolist() == expected_ids(random_text(100, 60))
    frame_without_dict = zstandard.compress(
        np.array(expected_ids(random_text(100, 60)), "<u2").tobytes()
    )
    assert entry_df.first()["length"] < len(frame_without_dict)


def test_detects_dictionary_mismatch(spark, tmp_path):
    store = plans.store_tokens(documents(spark, [(1, "one short text")]), str(tmp_path))
    assert plans.token_checksums(store).first()["n_tokens"] == 4
    (tmp_path / "dictionary").write_bytes(b"made up for the test")
    with pytest.raises(Exception, match="another dictionary|Checksum"):
        store.read()


def test_rejects_non_empty_output_directory(spark, store):
    with pytest.raises(FileExistsError):
        plans.store_tokens(documents(spark, []), store.folder)


def test_empty_input_writes_empty_store(spark):
    assert (
        plans.token_checksums(plans.store_tokens(documents(spark, []))).collect() == []
    )
