"""Parsers of the three JSON payloads embedded in every impression.

Text that is not one complete JSON value gives nulls, keys are case-sensitive,
a JSON number read into a string leaf gives its text and a lone object read as
an array gives a one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves of the exchange config: pdata.intent.{AD_SIZE, DSP_KEY} and these
# pdata leaves.
EXCHANGE_PDATA_LEAVES = (
    "EXCHANGE_ID", "PUBLISHER_ID", "SOURCE_URL", "UNIVERSAL_SITE_ID",
    "CREATIVE_ID", "AUCTION_ID", "IO_NAME", "LI_NAME", "DSP_NAME", "vertical",
    "DEVICE_NAME",
)
EXCHANGE_INTENT_LEAVES = ("AD_SIZE", "DSP_KEY")

# Leaves of one element of the creative array (a row of the creative feed).
CREATIVE_ROW_LEAVES = (
    "heading", "tnc", "active", "HeadingText", "adSize", "language", "hero",
    "startdate", "locale", "url", "rowid", "offer", "enddate", "retailerLogo",
    "dayofweek", "Event", "html", "hourofday", "btn", "PersonalizationField",
)
# Leaves of the first creative element that become features.
CREATIVE_FEATURE_LEAVES = ("html", "adSize", "dayofweek", "heading", "url")

# Leaves of the creative metadata: ZIP.{isCreativeDs, mainDSrowID, rowID}
# and ZIP.data.{store_id, zipcode, active, id, url, rowid}.
METADATA_ZIP_LEAVES = ("isCreativeDs", "mainDSrowID", "rowID")
METADATA_DATA_LEAVES = ("store_id", "zipcode", "active", "id", "url", "rowid")


def _struct(leaves) -> str:
    return "struct<" + ", ".join(f"`{x}`: string" for x in leaves) + ">"


def exchange_config_schema(pdata_leaves=EXCHANGE_PDATA_LEAVES,
                           intent_leaves=EXCHANGE_INTENT_LEAVES) -> str:
    inner = [f"`intent`: {_struct(intent_leaves)}"] if intent_leaves else []
    inner += [f"`{x}`: string" for x in pdata_leaves]
    return f"struct<pdata: struct<{', '.join(inner)}>>"


def creative_metadata_schema(zip_leaves=METADATA_ZIP_LEAVES,
                             data_leaves=METADATA_DATA_LEAVES) -> str:
    inner = [f"`{x}`: string" for x in zip_leaves]
    if data_leaves:
        inner.append(f"`data`: {_struct(data_leaves)}")
    return f"struct<ZIP: struct<{', '.join(inner)}>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r"  # that JSON allows around a value
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _complete(text, schema: str) -> Column:
    """``from_json`` of a text that must be one complete value.

    Read as the only element of an array, text followed by anything else is
    malformed or gives a second element."""
    held = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), f"array<{schema}>", STRICT)
    return F.get(F.get(F.filter(F.array(held), lambda a: F.size(a) == 1), 0), 0)


def parse_exchange_config(text, pdata_leaves=EXCHANGE_PDATA_LEAVES,
                          intent_leaves=EXCHANGE_INTENT_LEAVES) -> Column:
    """``exconfig`` text as a struct ``pdata{intent{...}, ...}``."""
    return _complete(text, exchange_config_schema(pdata_leaves, intent_leaves))


def parse_creative_rows(text, leaves=CREATIVE_ROW_LEAVES) -> Column:
    """``dsData`` text as an array of creative-row structs.

    A lone object counts as an array of one.  Elements are read one by one, so
    one that is no object has null leaves and leaves the others as they are.
    """
    text = F.btrim(_col(text), F.lit(WHITE_SPACE))
    rows = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    # An element that is a text stays one, even if the text holds an object.  Types are only
    # looked up where that is possible.
    types = F.try_variant_get(F.try_parse_json(rows), "$", "array<variant>")

    def leaves_of(row, i):
        is_text = rows.rlike(r'[\[,]\s*"\s*\{') & (F.schema_of_variant(F.get(types, i)) == "STRING")
        return F.when(~F.coalesce(is_text, F.lit(False)), F.from_json(row, _struct(leaves)))

    return F.transform(_complete(rows, "array<string>"), leaves_of)


def parse_creative_metadata(text, zip_leaves=METADATA_ZIP_LEAVES,
                            data_leaves=METADATA_DATA_LEAVES) -> Column:
    """``dsMetaData_v2`` text as a struct ``ZIP{..., data{...}}``."""
    return _complete(text, creative_metadata_schema(zip_leaves, data_leaves))


def first_element(array) -> Column:
    """The first array element, or null for a null or empty array."""
    return F.get(_col(array), 0)


def segment_of(metadata_text) -> Column:
    """The creative (segment) id ``ZIP.mainDSrowID`` of a metadata payload."""
    return parse_creative_metadata(metadata_text, ("mainDSrowID",), ())["ZIP"]["mainDSrowID"]


def json_kind(text) -> Column:
    """What a JSON text is: 'object', 'array', 'scalar' or 'malformed'.

    Null text gives null.  'malformed' means the text is not one complete
    JSON value (truncated, bad syntax, empty).
    """
    t = _col(text)
    complete = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", STRICT)) == 1
    first = F.substring(F.btrim(t, F.lit(WHITE_SPACE)), 1, 1)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(~F.coalesce(complete, F.lit(False)), "malformed")
            .when(first == "{", "object").when(first == "[", "array").otherwise("scalar"))
