"""Domain constants of a monthly financial submission.

A submission is one workbook sent for one team. Its required sheets hold one
row per account and customer segment and one column per month. The values
below are the defaults of :class:`SubmissionSpec`; every job takes a spec so a
different template can be validated without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Required sheets, in the order the missing-sheet message lists them:
# result, accounting, notional, average balance, closing balance.
REQUIRED_SHEETS = ("RESULTADO", "CONTABIL", "FICTICIO", "SALDO_MEDIO", "SALDO_PONTA")

# The three sheets of the balance rule RESULTADO = CONTABIL + FICTICIO.
BALANCE_SHEETS = ("RESULTADO", "CONTABIL", "FICTICIO")

# Customer segments a row may name, matched exactly.
SEGMENTS = (
    "Empresas I",
    "Empresas II",
    "Empresas III",
    "Empresas I Massivo",
    "Select",
    "Select High",
    "Agro Select",
    "Governos",
    "Universidades",
    "Especial",
    "Prospera",
    "MEI",
)

# Key column headers: account code, line label, segment, source path.
COD_HEADER = "Cod"
LABEL_HEADER = "Itens / Período"
SEGMENT_HEADER = "Segmentos"
PATH_HEADER = "File_Paths"

# Month abbreviations, January to December, in Portuguese and in English.
MONTHS_PT = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")
MONTHS_EN = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# An imbalance is a difference strictly above one cent.
BALANCE_TOLERANCE = "0.01"

# Imbalance blocks shown in a rejection message.
REPORT_LIMIT = 10

# Ledger amounts are decimal(38,10); their absolute value must stay below 10^28.
VALUE_LIMIT = 1e28

# Pages of the staged-row review and of the ledger browser.
STAGE_PAGE_SIZE = 50
BROWSE_PAGE_SIZE = 100
DEFAULT_LIMIT = 1000

# Role given to a user whose record names none.
DEFAULT_ROLE = "user"


@dataclass(frozen=True)
class SubmissionSpec:
    """The template a submitted workbook must follow."""

    required_sheets: tuple[str, ...] = REQUIRED_SHEETS
    balance_sheets: tuple[str, ...] = BALANCE_SHEETS
    segments: tuple[str, ...] = SEGMENTS
    cod_header: str = COD_HEADER
    label_header: str = LABEL_HEADER
    segment_header: str = SEGMENT_HEADER
    path_header: str = PATH_HEADER
    tolerance: str = BALANCE_TOLERANCE
    report_limit: int = REPORT_LIMIT
    value_limit: float = VALUE_LIMIT
    month_names: dict[str, int] = field(
        default_factory=lambda: {
            **{m: i + 1 for i, m in enumerate(MONTHS_PT)},
            **{m: i + 1 for i, m in enumerate(MONTHS_EN)},
        }
    )


DEFAULT_SPEC = SubmissionSpec()
