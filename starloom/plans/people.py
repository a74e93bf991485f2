"""Consumer records of one person under different spellings of name and address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import trim_space
from starloom.operators.linkage import Field, match_records

FIELDS = [Field("first_name", near=1), Field("last_name", near=1), Field("street", near=2), Field("city", near=1), Field("state"), Field("zip", near=1)]
#: A person keeps the spelling of one name at least, and either the postal code, or the city and the house number.
BLOCKS = [("first_name", "zip"), ("last_name", "zip"), ("first_name", "city", "house_number"), ("last_name", "city", "house_number")]


def match_people(records: DataFrame) -> DataFrame:
    """``(record_a, record_b, match_probability)`` of records that are one person with a probability of 0.5 or more.

    ``records`` has a distinct ``record_id`` and ``first_name``, ``last_name``, ``street``, ``city``, ``state`` and ``zip``.
    Case, outer white space and the four last digits of a long postal code don't matter; blank text counts as missing.
    """
    text = {f.name: F.lower(trim_space(F.col(f.name))) for f in FIELDS}
    clean = records.select("record_id", *(F.when(c != "", c).alias(name) for name, c in text.items()))
    number = F.regexp_extract("street", "^[0-9]+", 0)
    clean = clean.withColumns({"zip": F.substring("zip", 1, 5), "house_number": F.when(number != "", number)})
    return match_records(clean, FIELDS, BLOCKS, "record_id").withColumnsRenamed({"id_a": "record_a", "id_b": "record_b"})
