"""Stores: commit protocol, snapshots, staging, archive, export and incremental sync."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from ledgerline.sources.fs import create_new, list_names
from ledgerline.sources.stores import  LedgerStore, RawArchive, SnapshotTable, TeamExport
from ledgerline.streaming.sync import read_replica, sync_once

AT = dt.datetime(2025, 4, 1)


class Interrupted(Exception):
    pass


def test_a_name_is_taken_once(spark, work):
    assert create_new(spark, f"{work}/entry", "first") and not create_new(spark, f"{work}/entry", "second")
    assert [r.value for r in spark.read.text(f"{work}/entry").collect()] == ["first"] and list_names(spark, work) == ["entry"]


def test_snapshots_never_overwrite_the_current_one(spark, work):
    table = SnapshotTable(spark, f"{work}/teams", "id smallint, name string").create()
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, "a")], "id smallint, name string"))
    current = table.read()
    table.write(current.union(spark.createDataFrame([(2, "b")], "id smallint, name string")))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b")]


def test_export_replaces_only_exported_teams(spark, work):
    schema = "team_id smallint, submission_id bigint, sheet string, row_num int, headers array<string>, cells array<string>"
    export = TeamExport(spark, f"{work}/export")
    export.export(spark.createDataFrame([(1, 10, "RESULTADO", 2, ["Cod"], ["1"]), (2, 20, "RESULTADO", 2, ["Cod"], ["2"])], schema))
    export.export(spark.createDataFrame([(1, 11, "CONTABIL", 3, ["Cod"], ["3"])], schema))
    got = sorted((r.team_id, r.submission_id) for r in export.read().collect())
    assert got == [(1, 11), (2, 20)]
    archive = RawArchive(spark, f"{work}/archive")
    archive.append(spark.createDataFrame([(1, 10, "A", 2, None, ["x"])], schema))
    archive.append(spark.createDataFrame([(1, 11, "A", 2, None, ["y"])], schema))
    assert archive.read().count() == 2


def test_a_folder_per_version_holds_one_file(spark, work):
    rows = spark.sql("SELECT smallint(1) cod, 'a' itens_periodo, 's' segmentos, '' file_paths, 'CONTABIL' sheet_name, t team_name, "
                     "date'2025-01-01' dat_ref, decimal(2.5) value, v version, timestamp'2025-01-02 03:04:05' updated_at "
                     "FROM (SELECT explode(array('Câmbio – 50%/50%', 'B', NULL)) t), (SELECT explode(array(1, 2)) v), range(3)")
    store = LedgerStore(spark, f"{work}/ledger").create()
    for _ in range(2):
        store.write_versions(rows, "run")
    assert sorted(map(tuple, store.files().select(*rows.columns).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    folders = [files for _, _, files in os.walk(store.data_path) if files]
    assert [len(files) for files in folders] == [1] * 6
