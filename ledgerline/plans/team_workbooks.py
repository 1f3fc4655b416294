"""Write each team's latest figures back as a workbook in the upload layout, to be edited and sent again.

Spark sums the ledger rows into sheet rows and hands the rows of one team to
one task, sheet by sheet; the task writes the file where it stands. No figures
pass through the session that starts the job.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import LEDGER_DECIMAL
from ledgerline.operators.browse import latest_snapshot
from ledgerline.plans.files import folder_team
from ledgerline.sources import xlsx_files
from ledgerline.sources.fs import fs_path, saved
from ledgerline.sources.workbooks import read_folder, workbook_scan
from ledgerline.spec import COD_HEADER, LABEL_HEADER, MONTHS_PT, PATH_HEADER, REQUIRED_SHEETS, SEGMENT_HEADER

FILE_NAME = "planejamento.xlsx"
KEYS = ["cod", "itens_periodo", "segmentos", "file_paths"]
KEY_HEADERS = [COD_HEADER, LABEL_HEADER, SEGMENT_HEADER, PATH_HEADER]


def month_header(day: Column) -> Column:
    """``Fev/2025`` for the first of February 2025."""
    names = F.array(*[F.lit(m.capitalize()) for m in MONTHS_PT])
    return F.concat(F.get(names, F.month(day) - 1), F.lit("/"), F.year(day).cast("string"))


def sheet_figures(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """A row per team and data row of its workbook, and one without keys for each sheet.

    ``months`` lists the headers of the whole workbook in date order, and
    ``amounts`` the figure of each as text, 0 where there is none.
    """
    names = teams.select(F.col("name").alias("team_name")).distinct()
    cells = latest_snapshot(ledger.join(names, "team_name", "left_semi"))
    sums = saved(cells.groupBy("team_name", "sheet_name", *KEYS, "dat_ref").agg(F.sum("value").cast(LEDGER_DECIMAL).alias("total")), "figures")
    rows = sums.groupBy("team_name", "sheet_name", *KEYS).agg(F.map_from_entries(F.collect_list(F.struct("dat_ref", "total"))).alias("totals"))
    days = sums.groupBy("team_name").agg(F.sort_array(F.collect_set("dat_ref")).alias("days"))
    sheets = F.explode(F.array(*map(F.lit, REQUIRED_SHEETS))).alias("sheet_name")
    empty = days.select("team_name", sheets, *[F.lit(None).alias(c) for c in (*KEYS, "totals")])
    amounts = F.transform("days", lambda day: F.coalesce(F.try_element_at("totals", day), F.lit(0).cast(LEDGER_DECIMAL)).cast("string"))
    place = F.array_position(F.array(*map(F.lit, REQUIRED_SHEETS)), F.col("sheet_name")).cast("int")
    figures = rows.unionByName(empty).join(days, "team_name").select(
        "team_name", place.alias("sheet"), *KEYS, F.transform("days", month_header).alias("months"), amounts.alias("amounts")
    )
    return figures.join(teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name")), "team_name").drop("team_name")


def _target(spark: SparkSession, folder: str) -> str:
    """The folder as the file systems of Arrow name it, so that executors can write to it."""
    fs, path = fs_path(spark, folder)
    name = str(fs.makeQualified(path))
    return name.replace("file:/", "file:///", 1) if name.startswith("file:/") else name.replace("s3a://", "s3://", 1)


def write_team_workbooks(teams: DataFrame, ledger: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/equipe_NN/planejamento.xlsx`` for each team with ledger rows, in place of an earlier one.

    Returns ``team_id`` and ``path`` of each file. Teams that share a name get
    a file each. A task holds one workbook, packed.
    """
    target = _target(teams.sparkSession, folder)
    cloudpickle.register_pickle_by_value(xlsx_files)

    def write(batches):
        filesystem, root = arrow_fs.FileSystem.from_uri(target)
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for team, own in groupby(rows, lambda row: row[0]):

            def sheets():
                # Sheets without rows have one without keys, which comes first in every sheet and gives the headers.
                for sheet, lines in groupby(own, lambda row: row[1]):
                    headers = [*KEY_HEADERS, *next(lines)[6]]
                    figures = ([*line[2:6], *map(Decimal, line[7])] for line in lines)
                    yield REQUIRED_SHEETS[sheet - 1], chain([headers], figures)

            place = f"{root}/equipe_{team:02d}"
            filesystem.create_dir(place, recursive=True)
            content = xlsx_files.workbook(sheets())
            with filesystem.open_output_stream(f"{place}/{FILE_NAME}") as file:
                file.write(content)
            yield pa.RecordBatch.from_pydict({"team_id": [team], "path": [f"{place}/{FILE_NAME}"]}, pa.schema([("team_id", pa.int16()), ("path", pa.string())]))

    figures = sheet_figures(teams, ledger).select("team_id", "sheet", *KEYS, "months", "amounts")
    dealt = figures.repartition("team_id").sortWithinPartitions("team_id", "sheet", *KEYS)
    return saved(dealt.mapInArrow(write, "team_id smallint, path string"), "team-workbooks")


def read_team_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The data rows of all team workbooks in a folder, with a map from each month header to its amount."""
    rows = workbook_scan(read_folder(spark, folder)).where("read_error IS NULL")
    headers = rows.where("row_num = 1").select("path", "sheet_index", F.col("cells").alias("headers"))
    cell = lambda i: F.get("cells", F.lit(i))
    months = F.slice("headers", len(KEY_HEADERS) + 1, F.size("headers"))
    amounts = F.transform(F.slice("cells", len(KEY_HEADERS) + 1, F.size("headers")), lambda c: c.cast(LEDGER_DECIMAL))
    return rows.where("row_num > 1").join(headers, ["path", "sheet_index"]).select(
        folder_team(F.col("path")).alias("team_id"), "sheet_name", cell(0).cast("smallint").alias("cod"),
        *[cell(i).alias(c) for i, c in enumerate(KEYS) if i], F.map_from_arrays(months, amounts).alias("amounts"),
    )
