"""Small in-memory batches for tests: submissions, sheets and rows built from Python values."""

from __future__ import annotations

import datetime as dt

from ledgerline.sources.tables import LEDGER, SHEET_ROWS, SUBMISSIONS, TEAMS, WORKBOOK_SHEETS, Batch
from ledgerline.spec import REQUIRED_SHEETS

KEY_HEADERS = ["Cod", "Itens / Período", "Segmentos", "File_Paths"]
T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


class BatchBuilder:
    def __init__(self):
        self.submissions = []
        self.sheets = []
        self.rows = []

    def submission(self, sid, team_id, sheets, file_name="envio.xlsx", submitted_at=None, read_error=None):
        """``sheets``: list of (name, headers, rows); rows are cell lists or (row_num, cells)."""
        at = submitted_at or (T0 + dt.timedelta(minutes=sid))
        self.submissions.append((sid, team_id, file_name, "u1", at))
        if read_error is not None:
            self.sheets.append((sid, 0, None, None, read_error))
            return self
        for index, (name, headers, rows) in enumerate(sheets, start=1):
            self.sheets.append((sid, index, name, headers, None))
            for n, row in enumerate(rows):
                row_num, cells = row if isinstance(row, tuple) else (n + 2, row)
                self.rows.append((sid, index, row_num, cells))
        return self

    def batch(self, spark, teams=None, ledger=None, **kwargs) -> Batch:
        teams = teams if teams is not None else [(t, f"Equipe {t}", None) for t in range(5)]
        return Batch(
            spark=spark,
            submissions=spark.createDataFrame(self.submissions, SUBMISSIONS),
            workbook_sheets=spark.createDataFrame(self.sheets, WORKBOOK_SHEETS),
            sheet_rows=spark.createDataFrame(self.rows, SHEET_ROWS),
            teams=spark.createDataFrame(teams, TEAMS),
            ledger=spark.createDataFrame(ledger or [], LEDGER),
            **kwargs,
        )


def golden_sheets(ficticio=(45000, 20000, 4000), months=("Jan/25", "Fev/25"), skip=(), contabil_months=None):
    """The five-sheet example: three accounts, January amounts, February blank but for account 1001."""
    jan = {
        "RESULTADO": (150000, 75000, 30000),
        "CONTABIL": (100000, 50000, 25000),
        "FICTICIO": ficticio,
        "SALDO_MEDIO": (10, 10, 10),
        "SALDO_PONTA": (20, 20, 20),
    }
    keys = [("1001", "Empresas I"), ("1002", "Select"), ("1003", "Prospera")]
    out = []
    for name in REQUIRED_SHEETS:
        if name in skip:
            continue
        labels = list(contabil_months if (name == "CONTABIL" and contabil_months) else months)
        rows = []
        for i, (cod, seg) in enumerate(keys):
            values = {"Jan/25": str(jan[name][i]), "Fev/25": None}
            if cod == "1001" and name in ("RESULTADO", "CONTABIL"):
                values["Fev/25"] = "-250.50"
            rows.append([cod, f"Linha {cod}", seg, "\\\\fs\\planejamento\\base.xlsx"] + [values.get(m) for m in labels])
        out.append((name, KEY_HEADERS + labels, rows))
    return out


CORRECTED = (50000, 25000, 5000)
