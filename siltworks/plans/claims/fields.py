"""Field definitions and column groups for claim items."""

from __future__ import annotations

from dataclasses import replace

from siltworks.functions.casts import SHORT_DATE
from siltworks.operators.shred import Field

WHOLE_AMOUNT_TYPE = "decimal(38,0)"

# Maps each column to its source key, spelled exactly as in the extract's header.
CLAIM_FIELDS = (
    Field("claimant_id", "CLAIMANT_ID", "int"),
    Field("claim_item_id", "CLAIM_ITEM_ID", "int"),
    Field("type", "TYPE"),
    Field("received_date", "RECEIVED_DATE", SHORT_DATE),
    Field("charge_amount", "CHARGE_AMT", WHOLE_AMOUNT_TYPE),
    Field("allowed_amount", "ALLOWED_AMT", WHOLE_AMOUNT_TYPE),
    Field("diagnostic_code_1", "DIAG_CODE_1"),
    Field("diagnostic_code_2", "DIAG_CODE_2"),
    Field("diagnostic_code_3", "DIAG_CODE_3"),
    Field("diagnostic_code_4", "DIAG_CODE_4"),
    Field("diagnostic_code_5", "DIAG_CODE_5"),
    Field("claim_code", "CLAIM_CODE"),
    Field("revenue_code_procedure_description", "RevCode/PROCEDURE_DESCRIPTION"),
    Field("claim_code_modifier", "CLAIM_CODE_MODIFIER"),
    Field("claim_code_modifier_2", "CLAIM_CODE_MODIFIER_2"),
    Field("units", "units", "int"),
    Field("oi_in_network", "OI_IN_NETWORK"),
    Field("service_provider", "SERVICE_PROVIDER"),
    Field("service_address_3", "SERVICE_ADDRESSS_3"),
    Field("service_address_2", "SERVICE_ADDRESSS_2"),
)

CLAIM_COLUMNS = tuple(field.name for field in CLAIM_FIELDS)
DIAGNOSIS_COLUMNS = tuple(
    name for name in CLAIM_COLUMNS if name.startswith("diagnostic_code")
)
AMOUNT_COLUMNS = ("charge_amount", "allowed_amount")
ADDRESS_COLUMNS = ("service_address_2", "service_address_3")
DESCRIPTION_COLUMN = "revenue_code_procedure_description"

# Natural keys of an item and a billed service, in the order they are hashed into surrogate keys.
ITEM_KEY_COLUMNS = ("service_provider", "claimant_id", "claim_item_id")
SERVICE_COLUMNS = ("claim_code", "claim_code_modifier", "claim_code_modifier_2")


def fields_with_scale(amount_scale: int) -> tuple[Field, ...]:
    """Return the claim fields with amounts at ``amount_scale`` decimals instead of whole units."""
    return tuple(
        (
            replace(field, type=f"decimal(38,{amount_scale})")
            if field.type == WHOLE_AMOUNT_TYPE
            else field
        )
        for field in CLAIM_FIELDS
    )
