"""Role-based row filters and column masks for customer data."""

from tierhouse.functions.masking import digest, partial_email
from tierhouse.operators.governance import Grant, constant_mask

# ISO codes of the member states of the European Union.
EU_COUNTRIES = tuple(
    "AT BE BG CY CZ DE DK EE ES FI FR GR HR HU IE IT LT LU LV MT NL PL PT RO SE SI SK".split()
)
IN_EU = f"country_code IN {EU_COUNTRIES}"

_PSEUDONYMIZATION_MASKS = {
    "national_id": digest,
    "email": partial_email,
    "annual_income": constant_mask(None),
}
_REDACTION_MASKS = {
    "national_id": constant_mask("***MASKED***"),
    "email": constant_mask("***@***.***"),
    "annual_income": constant_mask(None),
}

# The grants cover only these attributes. Do not expose other columns through them.
EXPOSED_ATTRIBUTES = ["country_code", "national_id", "email", "annual_income"]

GRANTS = {
    "compliance": Grant(),
    "bi_developer": Grant(masks=_PSEUDONYMIZATION_MASKS),
    "global_analyst": Grant(masks=_REDACTION_MASKS),
    "eu_analyst": Grant(rows=IN_EU, masks=_REDACTION_MASKS),
}
