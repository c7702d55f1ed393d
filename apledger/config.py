"""Source profiles and run parameters.

Each ERP source differs from the others in a handful of switches. They live
here as data, so one plan serves every source: each switch becomes a literal
condition on ``source`` (for instance ``source IN ('elm', 'hazel')``) inside
the shared plan, and no per-source branch of the plan exists.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default reporting date; callers pass their own ``as_of`` for real runs.
DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Years kept before the as-of year (the current year and the two before it).
YEARS_BACK = 2

# Invoice document types that make a vendor line an invoice item.
INVOICE_DOC_TYPES = ("RE", "RM", "RS", "IA", "II", "KI", "KK", "KN", "MJ", "UN")

# Of those, the types that are purchase-order invoices in the by-type rule.
PO_DOC_TYPES = ("RE", "RM", "RS")

# Vendor-line tests: vendor account type, blank special-ledger flag and the
# balance-sheet flag, compared exactly.
VENDOR_ACCOUNT_TYPE = "K"
BLANK_FLAG = ""
BALANCE_SHEET_FLAG = "X"

# Workflow link type and task prefix of an approval workflow link.
APPROVAL_LINK_TYPE = 99
APPROVAL_TASK_PREFIX = "WS"

# Work item types that count as the latest approval step.
APPROVAL_ITEM_TYPES = ("W", "F")

# Work item statuses that mean a step still waits for its agent.
PENDING_STATUSES = ("READY", "STARTED")

# Clearing documents of payments start with this prefix.
PAYMENT_CLEARING_PREFIX = "2"

# Spend type tags.
PO_BACKED = "LIV"
NON_PO = "FI"


@dataclass(frozen=True)
class VendorRule:
    """Vendor restriction of one company; ``None`` bounds mean all vendors."""

    company: str
    vendor_from: str | None = None
    vendor_to: str | None = None


@dataclass(frozen=True)
class SourceProfile:
    """What makes one ERP source's ledger differ from the others.

    source                the name used in the extracts
    label                 output label, used also by ``org_map`` and currency factors
    scope_name            the source's name in ``scope_rules``
    system_id             system id written to the ledger
    doc_types             invoice document types reported by the source
    dedupe_versions       keep only the newest version of each posted line first
    invoice_match         'required': unmatched items of a PO document are FI
                          candidates; 'optional': every item is LIV
    exclude_on_company    whether company is part of the FI suppression key
    require_vendor_group  drop lines whose vendor is unknown or out of scope
    vendor_rules          per-company vendor restrictions; empty = none
    constants             output columns overwritten with a fixed value
    renames               per entity, the source's drifted column names mapped
                          to the common names, applied when conforming extracts
    """

    source: str
    label: str | None = None
    scope_name: str | None = None
    system_id: str | None = None
    doc_types: tuple[str, ...] = INVOICE_DOC_TYPES
    dedupe_versions: bool = False
    invoice_match: str = "required"
    exclude_on_company: bool = True
    require_vendor_group: bool = True
    vendor_rules: tuple[VendorRule, ...] = ()
    constants: dict[str, str] = field(default_factory=dict)
    renames: dict[str, dict[str, str]] = field(default_factory=dict)

    @property
    def output_label(self) -> str:
        return self.label or self.source


# Placeholder text some sources write over PO function and service approver.
PLACEHOLDER_CONSTANTS = {"po_function": "NA", "service_approver": "NA"}

# Line number column as most sources deliver it.
LINE_ITEM_RENAME = {"posted_lines": {"line_item": "line_no"}}

# The nine sources of the consolidated ledger and their switches.
DEFAULT_PROFILES: tuple[SourceProfile, ...] = (
    SourceProfile("alder", system_id="alder"),
    SourceProfile("birch", system_id="birch", exclude_on_company=False,
                  constants=PLACEHOLDER_CONSTANTS, renames=LINE_ITEM_RENAME),
    SourceProfile("cedar", system_id="cedar", constants=PLACEHOLDER_CONSTANTS,
                  renames=LINE_ITEM_RENAME),
    SourceProfile("dogwood", system_id="dogwood", constants=PLACEHOLDER_CONSTANTS),
    SourceProfile(
        "elm",
        system_id="elm",
        dedupe_versions=True,
        require_vendor_group=False,
        vendor_rules=(
            VendorRule("7000", "0000100001", "0000100003"),
            VendorRule("7000", "0000100005", "0000100005"),
            VendorRule("7010"),
            VendorRule("7100"),
        ),
        constants=PLACEHOLDER_CONSTANTS,
        renames=LINE_ITEM_RENAME,
    ),
    SourceProfile(
        "fir",
        system_id="fir",
        vendor_rules=(
            VendorRule("8000", "0000000000", "0999999999"),
            VendorRule("8100"),
            VendorRule("8200"),
            VendorRule("8300"),
            VendorRule("1000"),
        ),
        constants=PLACEHOLDER_CONSTANTS,
        renames=LINE_ITEM_RENAME,
    ),
    SourceProfile("ginkgo", system_id="ginkgo", constants=PLACEHOLDER_CONSTANTS,
                  renames=LINE_ITEM_RENAME),
    SourceProfile("hazel", system_id="hazel", require_vendor_group=False,
                  constants=PLACEHOLDER_CONSTANTS,
                  renames={**LINE_ITEM_RENAME, "parked_headers": {"internal_ref": "posting_date"}}),
    SourceProfile("ivy", system_id="ivy", invoice_match="optional",
                  constants=PLACEHOLDER_CONSTANTS, renames=LINE_ITEM_RENAME),
)


def profile_map(profiles=DEFAULT_PROFILES) -> dict[str, SourceProfile]:
    return {p.source: p for p in profiles}


def cutoff_year(as_of: dt.date | str | None = None, years_back: int = YEARS_BACK) -> int:
    """First fiscal year kept for a run dated ``as_of``."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of.year - years_back


def as_date(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
