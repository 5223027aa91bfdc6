"""Tests for the content store and bulk lookups. Corrupt file bodies are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

from shelfmark.distributed import joins
from shelfmark.errors import CorruptContentError
from shelfmark.operators import content, lookups
from shelfmark.operators.bodies import block_digests, body_facts, hash_numbered_blocks
from shelfmark.operators.integrity import select_distinct_values
from shelfmark.operators.studies import filter_studies_by_org
from shelfmark.plans.download import download_to_table
from shelfmark.plans.maintenance import drop_unused_files
from shelfmark.schemas import (
    ACCESS_LOG,
    BODIES,
    FILES,
    LISTING,
    REJECTED_BODIES,
    STUDIES,
    VERSIONS,
)
from shelfmark.sources.shares import create_mirror_share
from tests.helpers import (
    block_hash,
    make_body_rows,
    populate_site,
    make_df,
    get_stored_path,
    meta,
    make_poll_rows,
    rows,
)


class RecordingShare:
    """Fake share that records requested hashes and can fail at a given batch."""

    def __init__(self, spark, bodies, fails_at_wave: int | None = None):
        self.answer = create_mirror_share(
            make_df(spark, BODIES, bodies), "/importer/files"
        )
        self.fails_at_wave = fails_at_wave
        self.calls = []

    def __call__(self, requests):
        self.calls.append({digest for (digest,) in rows(requests, "content_hash")})
        for batch_index, batch in enumerate(self.answer(requests)):
            if batch_index == self.fails_at_wave:
                raise ConnectionError
            yield batch


def wanted(spark, *bodies: bytes):
    request_rows = [(block_hash(body), "/lab/s/x") for body in bodies]
    return make_df(spark, "content_hash string, remote_path string", request_rows)


def test_download_stores_only_valid_bodies_and_does_not_refetch_them(spark, site):
    valid_bodies = [b"", b"\x00\xff", meta("x")]
    share = RecordingShare(
        spark, [*make_body_rows(valid_bodies), (get_stored_path(b"cut short"), b"cut")]
    )
    expected = [
        ("rejected", 3),
        *(("stored", len(body)) for body in valid_bodies),
        ("unreachable", None),
    ]
    for _ in range(2):
        report = download_to_table(
            site, wanted(spark, *valid_bodies, b"cut short", b"absent"), share
        )
        assert rows(report, "status", "size_bytes") == expected

    stored = site.content()
    assert rows(stored.bodies) == sorted(make_body_rows(valid_bodies))
    assert rows(stored.recorded.drop("modified_micros")) == rows(
        body_facts(stored.bodies)
    )
    assert set(rows(site.state.read(REJECTED_BODIES), "body")) == {(b"cut",)}
    assert share.calls[1] == {block_hash(b"cut short"), block_hash(b"absent")}


def test_download_replaces_corrupt_body(spark, site):
    populate_site(
        site,
        {BODIES: [(get_stored_path(b"whole"), b"who"), *make_body_rows([b"fine"])]},
    )
    share = RecordingShare(spark, make_body_rows([b"whole", b"fine"]))
    download_to_table(site, wanted(spark, b"whole", b"fine"), share)
    assert share.calls == [{block_hash(b"whole")}]
    assert rows(site.state.read(BODIES), "body") == [(b"fine",), (b"whole",)]


def test_corrupt_body_is_retained_until_valid_replacement_is_downloaded(spark, site):
    complete_bodies = [b"unanswered", b"answered wrongly", b"restored"]
    truncated_rows = [(get_stored_path(body), body[:3]) for body in complete_bodies]
    populate_site(site, {BODIES: truncated_rows})
    share_rows = [
        (get_stored_path(b"answered wrongly"), b"wrong"),
        *make_body_rows([b"restored"]),
    ]
    with pytest.raises(ConnectionError):
        download_to_table(
            site,
            wanted(spark, *complete_bodies),
            RecordingShare(spark, share_rows, fails_at_wave=0),
        )
    assert rows(site.state.read(BODIES)) == sorted(truncated_rows)

    report = download_to_table(
        site, wanted(spark, *complete_bodies), RecordingShare(spark, share_rows)
    )
    assert rows(report, "status") == [("rejected",), ("stored",), ("unreachable",)]
    stored = site.content()
    assert rows(stored.bodies) == sorted(
        [*truncated_rows[:2], *make_body_rows([b"restored"])]
    )
    assert rows(stored.recorded.drop("modified_micros")) == rows(
        body_facts(stored.bodies)
    )


def test_interrupted_download_resumes_from_last_commit(spark, site, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    bodies = [bytes([n]) for n in range(25)]
    failing_share = RecordingShare(spark, make_body_rows(bodies), 2)
    healthy_share = RecordingShare(spark, make_body_rows(bodies))
    with pytest.raises(ConnectionError):
        download_to_table(site, wanted(spark, *bodies), failing_share)
    committed_count = site.state.read(BODIES).count()
    download_to_table(site, wanted(spark, *bodies), healthy_share)
    assert 0 < committed_count == len(bodies) - len(healthy_share.calls[0])
    assert rows(site.state.read(BODIES)) == sorted(make_body_rows(bodies))


def test_hash_numbered_blocks_handles_out_of_order_blocks(spark):
    body = bytes(range(50))
    blocks = [("big", n, body[4 * n : 4 * n + 4]) for n in reversed(range(13))] + [
        ("none", 0, b"")
    ]
    blocks_df = make_df(
        spark, "stored_path string, block_no int, block binary", blocks
    ).repartition(5)
    digests = rows(hash_numbered_blocks(blocks_df))
    assert digests == rows(
        block_digests(make_df(spark, BODIES, [("big", body), ("none", b"")]), 4)
    )
    assert {row[-1] for row in digests} == {block_hash(body, 4), block_hash(b"")}


def test_strict_verification_raises_only_on_hash_mismatch(spark):
    files_df = make_df(
        spark, FILES, [(1, block_hash(b"a"), "a"), (2, "h", "gone"), (3, "h3", "c")]
    )
    body_metadata_df = body_facts(make_df(spark, BODIES, [("a", b"a"), ("c", b"c")]))
    with pytest.raises(CorruptContentError, match="file 3"):
        content.verify_files(files_df, body_metadata_df, strict=True)
    result_df = content.verify_files(
        files_df.filter("id < 3"), body_metadata_df, strict=True
    )
    assert rows(result_df, "file_id", "status") == [(1, "ok"), (2, "missing")]


def test_drop_unused_files_is_idempotent(spark, site):
    file_rows = [(1, "used", "a"), (2, block_hash(b"listed"), "b"), (3, "idle", "c")]
    populate_site(site, {FILES: file_rows, ACCESS_LOG: [(1, 99, 1)]})
    listing_df = make_df(spark, LISTING, make_poll_rows(1, {"bad path": b"listed"}))
    assert rows(drop_unused_files(site, listing_df), "id") == [(3,)]
    assert rows(drop_unused_files(site, listing_df)) == []
    assert rows(site.state.read(FILES)) == file_rows[:2]


def test_file_lookups_handle_duplicate_and_unmatched_keys(spark):
    files_df = make_df(
        spark, FILES, [(1, "a", "first"), (2, "a", "again"), (3, "b", "other")]
    )
    keys_df = make_df(spark, "content_hash string", zip(["a", "a", "z", None]))
    matched_rows = [("a", 1, "first")] * 2
    assert rows(lookups.with_file_by_hash(keys_df, files_df, "inner")) == matched_rows
    assert rows(lookups.with_file_by_hash(keys_df, files_df)) == [
        (None,) * 3,
        *matched_rows,
        ("z", None, None),
    ]
    assert rows(select_distinct_values(files_df, "content_hash")) == [("a",), ("b",)]


def test_study_and_version_lookups(spark):
    flags = [True, False, None]
    study_rows = [(n, 1, "lab", f"s{n}", flag) for n, flag in enumerate(flags)]
    studies_df = make_df(spark, STUDIES, [*study_rows, (9, 2, "Lab", "s0", True)])
    keys_df = make_df(
        spark, "org_name string, study_name string", [("lab", "s1"), ("lab", "S1")]
    )
    assert rows(lookups.with_study_by_name(keys_df, studies_df), "study_id") == [
        (None,),
        (1,),
    ]
    assert rows(filter_studies_by_org(studies_df, keys_df), "id") == [(0,), (1,), (2,)]
    assert rows(filter_studies_by_org(studies_df, keys_df, available=False), "id") == [
        (1,)
    ]

    versions_df = make_df(
        spark,
        VERSIONS,
        [(n, study_id, "h", *flags) for n, study_id in enumerate([1, 2, 1])],
    )
    keys_df = make_df(
        spark, "study_id long, aggregate_hash string", [(1, "h"), (3, "h")]
    )
    assert rows(lookups.with_version_by_hash(keys_df, versions_df)) == [
        (1, "h", 0, 2),
        (3, "h", None, None),
    ]
