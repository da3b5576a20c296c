"""Publishing is all-or-nothing and reruns leave exactly one copy."""

from wavespark.operators.harmonize import harmonize_waves
from wavespark.plans import inputs as I
from wavespark.plans.publish import CLEAN_SCHEMA, UNIFIED_SCHEMA, load_wave, publish_cleaned
from wavespark.plans.uploads import WAVE_TABLE_SCHEMA, add_uploads, merged_wave, seed_wave
from wavespark.plans.upsert import compact
from wavespark.sources.csv_io import read_csv
from wavespark.sources.versioned import VersionedTable


def _sorted(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_refresh_rerun_and_interrupted_run_leave_one_copy(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    target_root = f"{scratch}/refresh"
    waves, rules = I.waves(spark, root), I.rules(spark, root, "company_size")
    first = _sorted(publish_cleaned(spark, waves, rules, VersionedTable(spark, target_root)))
    # A run that stopped after writing data but before its commit is never visible.
    I.cleaned(spark, root).write.parquet(f"{target_root}/data/stopped-run/table")
    second = publish_cleaned(spark, waves, rules, VersionedTable(spark, target_root))
    assert _sorted(second) == first
    readers_view = VersionedTable(spark, target_root)
    assert _sorted(readers_view.read(CLEAN_SCHEMA, parts=["table"])) == first
    csv = read_csv(spark, readers_view.paths(["csv"])["csv"], CLEAN_SCHEMA)
    assert csv.count() == len(first)


def test_wave_reload_replaces_only_that_wave(spark, data_root, scratch):
    root = f"{data_root}/odd"
    ws = I.waves(spark, root)
    table = VersionedTable(spark, f"{scratch}/unified")
    for y in (2018, 2019):
        load_wave(table, y, harmonize_waves({y: ws[y]}))
    load_wave(table, 2020, harmonize_waves({2020: ws[2020]}))
    load_wave(table, 2020, harmonize_waves({2020: ws[2020]}))
    got = VersionedTable(spark, f"{scratch}/unified").read(UNIFIED_SCHEMA)
    want = harmonize_waves(ws)
    assert got.count() == want.count()
    assert got.groupBy("wave").count().orderBy("wave").collect() == want.groupBy("wave").count().orderBy("wave").collect()


def test_upload_merge_rerun_leaves_the_table_unchanged(spark, data_root, scratch):
    from wavespark.operators import uploads as U
    from wavespark.sources.tables import read_table

    root = f"{data_root}/odd"
    lines = read_table(spark, root, "upload_lines")
    parsed = U.parsed_rows(U.tokenize_uploads(lines))
    wave = read_table(spark, root, "survey_2020")
    table = VersionedTable(spark, f"{scratch}/wave")
    for _ in range(2):
        seed_wave(table, wave)
        add_uploads(table, parsed)
        merged = merged_wave(table)
        once = _sorted(merged)
        assert merged.count() == wave.select("response_id").union(parsed.select("response_id")).distinct().count()
    compact(table, WAVE_TABLE_SCHEMA, "response_id", U.candidate_order)
    assert len(table.paths()) == 1
    assert _sorted(merged_wave(table)) == once
