import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from lakeferry.llm import read_token_files, token_files, write_token_files
from lakeferry.llm.jobs import token_file_report
from lakeferry.llm.seekable import SeekableReader, SeekableWriter
from lakeferry.llm.segments import resolve_tokenizer_path
from lakeferry.operators.lineage import materialize
from tests.llm.corpus import (
    create_documents,
    generate_fuzz_texts,
    create_numbered_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows
from tests.test_lost_tasks import fail_first_task_attempt

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *"aEΣİ1.,:'-é日😀́ \n\t\xa0　",
    " ",
    "The",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " word",
]


def make_encoder(path, eos_token_id=EOS_TOKEN_ID):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def expected_rows(path, texts, eos_token_id=EOS_TOKEN_ID):
    ids = list(map(make_encoder(path, eos_token_id), texts))
    return list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize(
    ("name", "end_id"),
    [("word_bpe_49k.json", EOS_TOKEN_ID), ("byte_bpe_50k.json", 70_000)],
)
def test_round_trip_across_multiple_files(spark, tmp_path, as_if_large, name, end_id):
    texts = [None, "", *generate_fuzz_texts(TEXT_FRAGMENTS, 600, 20)]
    manifest_df = write_token_files(
        create_numbered_documents(spark, texts),
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id,
        500,
    )
    assert manifest_df.count() > 8
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        resolve_tokenizer_path(name), texts, end_id
    )


def test_context_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path := str(tmp_path / "prepending.json"))
    texts = ["one two, three", "", "four"]
    write_token_files(
        create_numbered_documents(spark, texts),
        str(tmp_path / "out"),
        path,
        EOS_TOKEN_ID,
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path / "out"))
    ) == expected_rows(path, texts)


def test_standard_zstd_decoder_reads_concatenated_files(spark, tmp_path, path):
    texts = [generate_random_text(seed, 30) for seed in range(20)]
    write_token_files(
        create_numbered_documents(spark, texts),
        str(tmp_path),
        path,
        EOS_TOKEN_ID,
        tokens_per_file=500,
    )
    compressed = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.zst")))
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, "<u2").tolist() == [
        token for text in texts for token in make_encoder(path)(text)
    ]


def test_only_requested_documents_are_decompressed(spark, tmp_path, path):
    texts = [generate_random_text(seed, 50) for seed in range(10)]
    write_token_files(
        create_numbered_documents(spark, texts), str(tmp_path), path, EOS_TOKEN_ID
    )
    # Deliberately corrupt the first document's frame.
    file = min(tmp_path.glob("*.zst"))
    content = bytearray(file.read_bytes())
    content[40] ^= 1
    file.write_bytes(content)
    requested_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path), doc_ids=[7, 3, 99])
    )
    assert requested_rows == [expected_rows(path, texts)[doc_id] for doc_id in (3, 7)]
    assert read_token_files(spark, str(tmp_path), doc_ids=[]).count() == 0
    with pytest.raises(PythonException, match="Frame 0 is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_null_and_duplicate_ids_long_text_and_extra_columns(
    spark, tmp_path, path
):
    rows = [
        (None, "no id"),
        (-5, generate_random_text(1, 2000) * 400),
        (7, "same"),
        (7, "same"),
        (7, "other"),
    ]
    write_token_files(
        with_clashing_columns(create_documents(spark, rows), "ids", "start"),
        str(tmp_path),
        path,
        EOS_TOKEN_ID,
    )
    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert [doc_id for _, doc_id, _ in stored_rows] == [None, -5, 7, 7, 7]
    assert [start for start, _, _ in stored_rows] == list(
        accumulate((len(ids) for *_, ids in stored_rows[:-1]), initial=0)
    )
    assert sorted(ids for *_, ids in stored_rows) == sorted(
        make_encoder(path)(text) for _, text in rows
    )


def test_task_retries_after_write_do_not_duplicate_files(
    spark, tmp_path, path, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        token_files, "materialize", lambda df: materialize(fail_first_task_attempt(df))
    )
    texts = [generate_random_text(seed, 20) for seed in range(40)]
    manifest_df = write_token_files(
        create_numbered_documents(spark, texts),
        str(tmp_path),
        path,
        EOS_TOKEN_ID,
        tokens_per_file=300,
    )
    assert collect_sorted_rows(manifest_df, "file") == sorted(
        (file.name,) for file in tmp_path.iterdir() if file.is_file()
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        path, texts
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, path):
    assert (
        write_token_files(
            create_documents(spark, []), str(tmp_path), path, EOS_TOKEN_ID
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            create_numbered_documents(spark, ["late"]),
            str(tmp_path),
            path,
            EOS_TOKEN_ID,
        )


def test_seekable_reader_detects_truncated_files():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream)
    writer.add(b"first")
    writer.add_skippable(b"about")
    writer.finish()
    content = stream.getvalue()
    reader = SeekableReader(pa.BufferReader(content))
    assert (len(reader), reader.read(0), reader.read_skippable(1)) == (
        2,
        b"first",
        b"about",
    )
    for truncated in [*(content[:size] for size in range(len(content))), content[1:]]:
        with pytest.raises(OSError):
            SeekableReader(pa.BufferReader(truncated))


def test_report_matches_tokenizer(spark, sample_dir, path):
    texts = [
        doc["text"]
        for doc in sorted(
            read_input(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_rows(path, texts)
    ]
    assert collect_sorted_rows(token_file_report(spark, sample_dir)) == expected
