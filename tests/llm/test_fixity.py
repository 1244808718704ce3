"""WARC and fixity audit tests. All archives and their corruption are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.llm import corpus
from tripmart.llm import fixity, warc

SHAPE = fixity.TreeShape(leaf_bits=9, branch_bits=1, height=3)


def record(record_id: int, body: bytes | None = None) -> bytes:
    body = corpus.make_text(30, record_id).encode() if body is None else body
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [record(record_id) for record_id in range(40)]


def write_replicas(tmp_path, **replicas: dict[str, list[bytes]]) -> dict[str, str]:
    for replica, archives in replicas.items():
        (tmp_path / replica / "crawl 1").mkdir(parents=True)
        for name, records in archives.items():
            (tmp_path / replica / "crawl 1" / name).write_bytes(b"".join(records))
    return {replica: str(tmp_path / replica) for replica in replicas}


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_round_trip_preserves_pages(spark, tmp_path, compression):
    bodies = [*corpus.EDGE_CASE_TEXTS, record(1).decode() * 2, "é" * 10**6]
    rows = [(page_id, "http://a.example/", html) for page_id, html in enumerate(bodies)]
    rows += [(None, None, "x"), (None, None, "x"), (1, "a\r\nContent-Length: 0", "y")]
    pages_df = corpus.make_df(spark, rows, "page_id long, url string, html string")
    record_col = warc.build_page_record(
        col("page_id"), col("url"), col("html"), "2024-01-01T00:00:00Z"
    )
    warc.write_archives(
        pages_df.select(record_col.alias("record")), str(tmp_path / "out"), compression
    )

    records_df = warc.read_records(spark, str(tmp_path / "out"), with_blocks=True)
    expected = [
        (True, (url or "").replace("\r\n", "%0D%0A"), html or "")
        for _, url, html in rows
    ]
    assert_rows(
        records_df.select("well_formed", "url", col("block").cast("string")), expected
    )


def test_parser_recovers_from_corruption_and_covers_all_bytes():
    bad_length_record = RECORDS[1].replace(b"length: ", b"length: 9")
    content = b"junk" + RECORDS[0] + bad_length_record + RECORDS[2] + RECORDS[3][:-9]
    parsed = list(warc.split_records("a.warc", content))
    assert [row["well_formed"] for row in parsed] == [False, True, False, True, False]
    assert sum(row["length"] for row in parsed) == len(content)

    members = [gzip.compress(raw_record) for raw_record in RECORDS[:3]]
    members[1] = members[1][:30] + bytes(10) + members[1][40:]
    parsed = list(warc.split_records("a.warc.gz", b"".join(members)))
    assert [row["record_id"] for row in parsed if row["well_formed"]] == ["<0>", "<2>"]
    assert len(parsed) == 3


def test_majority_vote_locates_each_corruption_type(spark, tmp_path):
    def corrupt_record_at(index):
        return [
            x[:-6] + b"!" + x[-5:] if i == index else x for i, x in enumerate(RECORDS)
        ]

    intact_archives = dict.fromkeys(["a", "b", "c", "d"], RECORDS)
    replica_dirs = write_replicas(
        tmp_path,
        one=intact_archives | {"a": corrupt_record_at(3)},
        two=intact_archives
        | {"a": corrupt_record_at(30), "b": RECORDS[:38] + RECORDS[39:]},
        three={"a": RECORDS + [record(77, b"x" * 600)], "b": RECORDS, "d": RECORDS},
    )
    audit = fixity.audit_replicas(spark, replica_dirs, SHAPE)
    offsets = [sum(map(len, RECORDS[:i])) for i in range(41)]
    expected = [
        ("one", "crawl 1/a", "<3>", "altered", offsets[3]),
        ("two", "crawl 1/a", "<30>", "altered", offsets[30]),
        ("two", "crawl 1/b", "<38>", "missing", None),
        ("two", "crawl 1/b", "<39>", "moved", offsets[38]),
        ("three", "crawl 1/a", "<77>", "unexpected", offsets[40]),
        *(
            ("three", "crawl 1/c", f"<{record_id}>", "missing", None)
            for record_id in range(40)
        ),
    ]
    findings_df = audit.findings.select(
        "replica", "archive", "record_id", "finding", "offset"
    )
    assert_rows(findings_df, expected)
    assert {row.archive for row in audit.roots.collect() if row.agree} == {"crawl 1/d"}


def test_merkle_root_matches_reference_and_ties_prefer_first_replica(spark, tmp_path):
    def hash_level(nodes, tag, parent_of):
        children = {}
        for position, digest in nodes.items():
            children.setdefault(parent_of(position), [tag]).append(
                f"{position}:{digest}"
            )
        return {
            index: corpus.sha256(",".join(entries))
            for index, entries in children.items()
        }

    digests = [hashlib.sha256(raw_record).hexdigest() for raw_record in RECORDS]
    nodes = {sum(map(len, RECORDS[:i])): digest for i, digest in enumerate(digests)}
    nodes = hash_level(nodes, "leaf", lambda offset: offset // 512)
    for parent_of in (lambda index: index // 2, lambda index: index // 2, lambda _: 0):
        nodes = hash_level(nodes, "node", parent_of)

    replica_dirs = write_replicas(
        tmp_path, z={"a": RECORDS}, y={"a": RECORDS + RECORDS[-1:]}
    )
    audit = fixity.audit_replicas(spark, replica_dirs, SHAPE)
    assert audit.roots.filter("replica = 'z'").first()[2:] == (nodes[0], 40, False)
    assert_rows(audit.findings.select("replica", "finding"), [("y", "unexpected")])


def test_handles_empty_replicas(spark, tmp_path):
    audit = fixity.audit_replicas(
        spark, write_replicas(tmp_path, one={}, two={"a": []}), SHAPE
    )
    assert audit.roots.isEmpty() and audit.findings.isEmpty()
