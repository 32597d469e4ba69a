"""Streams stopped and restarted part-way: every row lands exactly once and
the final tables equal the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squall.plans.warehouse import build_named_storms, parse_name_lines
from squall.sources import read_name_lines, read_storm_obs, read_table, table_path
from squall.streaming import ingest_name_lines_stream, ingest_storm_obs_stream
from squall.streaming.state import (
    fix_counts_6h_aggregate,
    fix_counts_6h_stream,
    hurricane_alerts_aggregate,
    hurricane_alerts_stream,
    peak_wind_aggregate,
    peak_wind_stream,
)
from tests.conftest import sf_dir
from tests.helpers import rows_of_spark


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.fixture(scope="module")
def landed():
    return sf_dir("odd")


@pytest.fixture(scope="module")
def chunks(landed):
    """The observation table cut, in arrival order, into four files."""
    table = pq.read_table(table_path(landed, "storm_obs"))
    out = tempfile.mkdtemp(prefix="squall-obs-chunks-")
    step = (table.num_rows + 3) // 4
    paths = []
    for i in range(4):
        p = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def deliver(paths, source):
    for p in paths:
        shutil.copy(p, os.path.join(source, os.path.basename(p)))


def test_storm_ingest_resumes_exactly_once(spark, landed, chunks):
    work = tempfile.mkdtemp(prefix="squall-stream-")
    source, table, ckpt = (os.path.join(work, d) for d in ("in", "table", "ckpt"))
    os.makedirs(source)
    deliver(chunks[:2], source)
    ingest_storm_obs_stream(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    first = read_table(spark, table).count()
    deliver(chunks[2:], source)
    ingest_storm_obs_stream(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    ingest_storm_obs_stream(spark, source, table, ckpt).awaitTermination()
    expected = build_named_storms(read_storm_obs(spark, table_path(landed, "storm_obs")), keep_received_at=True)
    got = read_table(spark, table).select(*expected.columns)
    assert 0 < first < got.count()
    assert rows(got) == rows(expected)


@pytest.mark.parametrize(
    "start, aggregate",
    [
        (peak_wind_stream, peak_wind_aggregate),
        (hurricane_alerts_stream, hurricane_alerts_aggregate),
        (fix_counts_6h_stream, fix_counts_6h_aggregate),
    ],
)
def test_stateful_streams_resume(spark, landed, chunks, start, aggregate):
    work = tempfile.mkdtemp(prefix="squall-state-")
    source, table, ckpt = (os.path.join(work, d) for d in ("in", "table", "ckpt"))
    os.makedirs(source)
    deliver(chunks[:1], source)
    start(spark, source, table, ckpt).awaitTermination()
    deliver(chunks[1:], source)
    start(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    expected = aggregate(read_storm_obs(spark, table_path(landed, "storm_obs")))
    assert rows(read_table(spark, table).select(*expected.columns)) == rows(expected)


def test_name_file_stream_picks_txt_in_any_case(spark):
    # Made-up delivery files; the .csv file must be ignored.
    work = tempfile.mkdtemp(prefix="squall-names-")
    source, table, ckpt = (os.path.join(work, d) for d in ("in", "table", "ckpt"))
    os.makedirs(source)
    with open(os.path.join(source, "AA00.TXT"), "w") as f:
        f.write("AA,F,1990,Mira,12\nAA,F,1990,Mira,12\n\n")
    ingest_name_lines_stream(spark, source, table, ckpt).awaitTermination()
    with open(os.path.join(source, "BB00.txt"), "w") as f:
        f.write("BB,M, 1991 ,Olek ,7.5\nBB,M\n")
    with open(os.path.join(source, "notes.csv"), "w") as f:
        f.write("x,y\n")
    ingest_name_lines_stream(spark, source, table, ckpt).awaitTermination()
    got = read_table(spark, table)
    assert got.count() == 5
    expected = parse_name_lines(read_name_lines(spark, source)).select(*got.columns)
    assert rows(got) == rows(expected)
    assert got.where(F.col("file_name") == "BB00.txt").where(F.col("birth_year") == 1991).first().popularity == 7
