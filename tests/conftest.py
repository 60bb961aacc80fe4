import json
import os
import tempfile

import pytest

from policyframe.session import build_session

RESPONSE_SCHEMA = ("response_id BIGINT, snapshot_id STRING, command STRING, req_name STRING, "
                   "req_offset BIGINT, req_limit INT, status INT, fetched_at TIMESTAMP, "
                   "body STRING")
SNAPSHOT_SCHEMA = ("snapshot_id STRING, server_name STRING, domain_name STRING, "
                   "taken_at TIMESTAMP, api_version STRING, collector STRING, note STRING")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "policyframe-tests",
                            {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pf-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def tables(spark, tmp_path):
    """Writes stored-response tables from lists of response dicts; returns the folder."""

    def write(rulebase=(), packages=(), objects=(), snapshots=None):
        folder = str(tmp_path / "tables")
        ids = iter(range(1, 10_000))

        def rows(items):
            out = []
            for r in items:
                body = r.get("body")
                if body is not None and not isinstance(body, str):
                    body = json.dumps(body)
                out.append((r.get("response_id", next(ids)), r.get("snapshot_id", "s1"),
                            r["command"], r.get("req_name"), r.get("req_offset"),
                            r.get("req_limit"), r.get("status", 200), r.get("fetched_at"),
                            body))
            return out

        for name, items in (("rulebase_responses", rulebase), ("package_responses", packages),
                            ("object_responses", objects)):
            spark.createDataFrame(rows(items), RESPONSE_SCHEMA).write.parquet(
                f"{folder}/{name}.parquet")
        snaps = snapshots
        if snaps is None:
            import datetime as dt
            snaps = [("s1", "fw1", "D", dt.datetime(2025, 1, 1), None, "c", None)]
        spark.createDataFrame(snaps, SNAPSHOT_SCHEMA).write.parquet(
            f"{folder}/fw_snapshots.parquet")
        return folder

    return write


def scale_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
