"""Streams over ordered part files must end equal to the batch queries,
also when stopped and restarted midway."""

import datetime
import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructField, StructType

from oracle_compare import rows_of
from spendlens.functions.categories import CATEGORIES
from spendlens.plans import queries
from spendlens.sources.schemas import PAY_HISTORY, PROFILE_UPDATES
from spendlens.streaming import changelog, jobs
from spendlens.streaming import profiles as profile_streams

PARTS = 4


def _write_parts(src: str, dest: str, name: str, first: int, last: int) -> None:
    """Write slices ``first..last-1`` of a table as files that arrive in order."""
    table = pq.read_table(f"{src}/{name}.parquet")
    step = math.ceil(table.num_rows / PARTS)
    folder = f"{dest}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _copy(src: str, dest: str, name: str) -> None:
    shutil.copyfile(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")


def _stream_twice(spark, src, tmp_path, table, run, copies=()):
    dest, work = str(tmp_path / "tables"), str(tmp_path / "work")
    os.makedirs(dest)
    for c in copies:
        _copy(src, dest, c)
    _write_parts(src, dest, table, 0, PARTS // 2)
    run(spark, dest, work)
    _write_parts(src, dest, table, PARTS // 2, PARTS)
    return dest, run(spark, dest, work)


@pytest.fixture(params=["sf0.001", "odd"])
def src(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing table folder")
    return path


def test_spend_profiles_stream(spark, src, tmp_path):
    dest, got = _stream_twice(spark, src, tmp_path, "pay_history", jobs.spend_profiles_stream)
    assert rows_of(got.collect()) == rows_of(queries.spend_profiles(spark, dest).collect())


def test_odd_payments_of_a_spend_stream(spark, tmp_path):
    """Payments without user or amounts add nothing, repeated ones count once, and a file may be empty."""
    base = tmp_path / "tables"
    files = [[(1, None, 4), (2, 5, None), (3, 6, 2), (3, 6, 2)], [], [(3, 6, 2), (4, 6, None)]]
    os.makedirs(base / "pay_history.parquet")
    for i, rows in enumerate(files):
        table = pa.Table.from_pylist([{"pay_id": k, "uno": user, **dict.fromkeys(CATEGORIES, amount)} for k, user, amount in rows],
                                     pa.schema([(c, pa.int64()) for c in ("pay_id", "uno", *CATEGORIES)]))
        path = base / "pay_history.parquet" / f"part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = jobs.spend_profiles_stream(spark, str(base), str(tmp_path / "work"))
    assert sorted(map(tuple, got.collect())) == [(5, *[None] * 10), (6, *[0.1] * 10)]


def test_daily_category_spend_stream(spark, src, tmp_path):
    def run(s, d, w):
        daily, _ = jobs.daily_category_spend_stream(s, d, w)
        return daily
    dest, got = _stream_twice(spark, src, tmp_path, "pay_history", run)
    from oracle_compare import duck
    from spendlens.plans.oracle import oracle_queries
    want = duck(dest).sql(oracle_queries()["daily_category_spend_stream"]).fetchall()
    assert rows_of(got.collect()) == rows_of(want)


@pytest.mark.parametrize("bucket_keys", [40, 1_000_000])
def test_cf_update_stream(spark, src, tmp_path, bucket_keys):
    def run(s, d, w):
        return jobs.cf_update_stream(s, d, w, bucket_keys=bucket_keys)
    dest, got = _stream_twice(spark, src, tmp_path, "type_ratings", run)
    assert rows_of(got.collect()) == rows_of(queries.type_pair_ratings(spark, dest).collect())


def test_newer_ratings_take_off_what_they_replace(spark):
    def latest(*rows):
        return spark.createDataFrame([(rater, "ENFP", "INTJ", rate, (datetime.datetime(2026, 1, day), day))
                                      for rater, rate, day in rows], jobs.RATER_SCHEMA)
    now, moves = jobs.rating_steps(latest((1, 4.1, 5), (2, 3.0, 5)), latest((1, 2.3, 6), (2, 5.0, 4), (3, 1.0, 1)))
    assert {r.rater_uno: r.rate for r in now.collect()} == {1: 2.3, 2: 3.0, 3: 1.0}
    assert [(float(r.total), r.n_raters) for r in moves.collect()] == [(-0.8, 1)]


def test_nb_update_stream(spark, src, tmp_path):
    dest, got = _stream_twice(spark, src, tmp_path, "pay_examples", jobs.nb_update_stream,
                              copies=("pay_prototypes",))
    assert rows_of(got.collect()) == rows_of(queries.nb_update_batch(spark, dest).collect())


def test_a_repeated_profile_batch_changes_nothing(spark, tmp_path):
    """A batch that fails between its two tables is repeated from the version before it."""
    work = str(tmp_path)
    users, seen = profile_streams.profile_tables(spark, work)
    users.publish(spark.createDataFrame([], profile_streams.USERS), [], -1)
    form = {"update_id": 1, "uno": 5, "submitted_at": datetime.datetime(2026, 5, 1), "u_mbti": "ENFP"}
    row = lambda **values: {**dict.fromkeys(PAY_HISTORY.names), **values}
    events = StructType([StructField("form", PROFILE_UPDATES), StructField("payment", PAY_HISTORY)])
    batch = spark.createDataFrame(
        [({**dict.fromkeys(PROFILE_UPDATES.names, ""), **form}, None), (None, row(pay_id=1, uno=5, food=30)),
         (None, row(pay_id=1, uno=5, food=30)), (None, row(pay_id=2, uno=6, food=1))], events)
    handle = profile_streams.profile_handler(spark, work, None)
    handle(batch, 0)
    os.remove(f"{work}/seen_payments/versions/v=0/_COMPLETE")
    handle(batch, 0)
    handle(batch.where("form is null"), 1)
    assert {r.uno: (r.food, r.has_profile) for r in users.read().collect()} == {5: (30, True), 6: (1, False)}
    assert sorted(r.pay_id for r in seen.read().collect()) == [1, 2]


def test_odd_rows_of_a_profile_batch(spark, tmp_path):
    """Payments without user or amounts, repeated rows, rejected forms and an empty batch."""
    work = str(tmp_path)
    users, seen = profile_streams.profile_tables(spark, work)
    users.publish(spark.createDataFrame([], profile_streams.USERS), [], -1)
    events = StructType([StructField("form", PROFILE_UPDATES), StructField("payment", PAY_HISTORY)])
    form = lambda **values: ({**dict.fromkeys(PROFILE_UPDATES.names, ""), "submitted_at": datetime.datetime(2026, 5, 1), **values}, None)
    payment = lambda **values: (None, {**dict.fromkeys(PAY_HISTORY.names), **values})
    rows = [form(update_id=1, uno=5, u_mbti="ENFP"), form(update_id=1, uno=5, u_mbti="ENFP"), form(update_id=2, uno=7, is_lessor="x"),
            payment(pay_id=1, food=4), payment(pay_id=2, uno=5), payment(pay_id=3, uno=5, food=2), payment(pay_id=3, uno=5, food=2)]
    handle = profile_streams.profile_handler(spark, work, None)
    handle(spark.createDataFrame(rows, events), 0)
    handle(spark.createDataFrame([], events), 1)
    assert [(r.uno, r.u_mbti, r.food, r.edu) for r in users.read().collect()] == [(5, "ENFP", 2, None)]
    assert sorted(r.pay_id for r in seen.read().collect()) == [2, 3]
    rejected = spark.read.parquet(f"{work}/profile_quarantine").collect()
    assert [(r.update_id, r.uno, r.field, r.value) for r in rejected] == [(2, 7, "is_lessor", "x")]


@pytest.mark.parametrize("run,tables,times", [
    (profile_streams.live_profile_table, ("profile_updates", "pay_history"), 1),
    (jobs.spend_profiles_stream, ("pay_history",), 2),  # for the ids, and for the amounts
])
def test_how_often_a_batch_reads_its_files(spark, small, tmp_path, monkeypatch, run, tables, times):
    ended, wait = [], changelog.run_to_end
    monkeypatch.setattr(changelog, "run_to_end", lambda query: (ended.append(query), wait(query)))
    run(spark, small, str(tmp_path))
    read = sum(batch.numInputRows for query in ended for batch in query.recentProgress)
    assert read == times * sum(pq.read_metadata(f"{small}/{table}.parquet").num_rows for table in tables)


def test_replayed_bayes_batch_counts_once(spark, data_root, tmp_path):
    from spendlens.operators import bayes
    from spendlens.sources.tables import read_table
    small = os.path.join(data_root, "sf0.001")
    seed = bayes.counts_from_prototypes(read_table(spark, small, "pay_prototypes"))
    examples = read_table(spark, small, "pay_examples")
    first, second = examples.randomSplit([0.5, 0.5], seed=5)
    work = str(tmp_path / "nb")
    handle = jobs.nb_batch_handler(spark, seed, work)
    handle(first, 0)
    handle(second, 1)
    handle(second, 1)  # the same micro-batch delivered again after a failure
    got = jobs.current_nb_model(spark, work)
    assert rows_of(got.collect()) == rows_of(queries.nb_update_batch(spark, small).collect())


def test_table_sources_resolve_views(spark, data_root):
    from spendlens.sources.tables import read_source, read_table
    small = os.path.join(data_root, "sf0.001")
    read_table(spark, small, "product").createOrReplaceTempView("catalogue_view")
    assert read_source(spark, "table:catalogue_view", "product").count() == \
        read_source(spark, small, "product").count()


@pytest.mark.parametrize("job,table,copies,batch_query", [
    ("spend_profiles_stream", "pay_history", (), "spend_profiles"),
    ("nb_update_stream", "pay_examples", ("pay_prototypes",), "nb_update_batch"),
])
def test_streams_with_compaction(spark, data_root, tmp_path, job, table, copies, batch_query):
    src = os.path.join(data_root, "odd")
    if not os.path.isdir(src):
        pytest.skip("missing table folder")

    def run(s, d, w):
        return getattr(jobs, job)(s, d, w, compact_every=1)
    dest, got = _stream_twice(spark, src, tmp_path, table, run, copies=copies)
    assert any(name.endswith("_compacted") for name in os.listdir(tmp_path / "work"))
    assert rows_of(got.collect()) == rows_of(getattr(queries, batch_query)(spark, dest).collect())


def test_compaction_can_be_repeated_after_its_input_is_gone(spark, tmp_path):
    import shutil

    from pyspark.sql.types import LongType, StructField, StructType

    from spendlens.streaming import changelog
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name, compact in (("latest", lambda p: changelog.compact(spark, p, schema, ["k"])),
                              ("sums", lambda p: changelog.compact_sums(spark, p, schema, ["k"], ["v"]))):
            path = str(tmp_path / name)
            for batch in range(3):
                changelog.write_batch(spark.createDataFrame([(1, batch), (batch, 5)], schema), path, batch)
            first = compact(path)
            before = sorted(map(tuple, spark.read.parquet(first).collect()))
            shutil.rmtree(changelog.batch_path(path, 0))
            shutil.rmtree(changelog.batch_path(path, 1))
            assert compact(path) == first and sorted(map(tuple, spark.read.parquet(first).collect())) == before
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_waiting_files_share_a_batch(spark, data_root, tmp_path):
    dest, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _write_parts(os.path.join(data_root, "sf0.001"), dest, "pay_history", 0, PARTS)
    spark.conf.set("spendlens.stream.maxBytes", str(1 << 30))
    try:
        jobs.late_records_stream(spark, dest, work)
    finally:
        spark.conf.set("spendlens.stream.maxBytes", "1")
    assert os.listdir(f"{work}/too_late") == ["batch_id=0"]


def test_payment_streams_keep_ids_out_of_the_state_store(spark, data_root, tmp_path):
    dest = str(tmp_path / "tables")
    _write_parts(os.path.join(data_root, "sf0.001"), dest, "pay_history", 0, 2)
    jobs.spend_profiles_stream(spark, dest, str(tmp_path / "a"))
    jobs.daily_category_spend_stream(spark, dest, str(tmp_path / "b"))
    assert not os.path.exists(tmp_path / "a" / "checkpoints" / "spend_shares" / "state")
    assert not os.path.exists(tmp_path / "b" / "checkpoints" / "daily_spend" / "state")
