"""Table definitions for the marketing warehouse.

Three layers:

* the wide **source** row (44 columns, one page visit with the visitor's whole profile);
* the **normalised** layer (eight entities tied together by the consumer id ``agrid20``);
* the **star** layer (four dimensions and one fact).

Each layer table carries its declared string lengths so that writes can refuse values that
would not fit, and its declared primary and foreign keys so that the audits can check them.
Spark's ``CHAR(n)`` pads with spaces, so fixed-width columns are declared as bounded strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 44 source columns the loads read, with the types the source snapshot carries.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("AGRID20", T.StringType()),
    ("AGRID15", T.StringType()),
    ("FIRST_NAME", T.StringType()),
    ("LAST_NAME", T.StringType()),
    ("EMAIL", T.StringType()),
    ("MD5_EMAIL", T.StringType()),
    ("SHA256_EMAIL", T.StringType()),
    ("DEVICEID", T.StringType()),
    ("DEVICETYPE", T.StringType()),
    ("ADDRESS", T.StringType()),
    ("CITY", T.StringType()),
    ("STATE", T.StringType()),
    ("ZIP", T.StringType()),
    ("ZIP4", T.LongType()),
    ("BARCODE", T.LongType()),
    ("DPV", T.LongType()),
    ("LOAD_DATE", T.StringType()),
    ("UPDATE_DATE", T.StringType()),
    ("NCOA_DATE", T.StringType()),
    ("DEMO_ESTIMATEDINCOMECODE", T.StringType()),
    ("DEMO_HOMEOWNERPROBABILITYMODEL", T.StringType()),
    ("DEMO_LENGTHOFRESIDENCE", T.DoubleType()),
    ("DEMO_PRESENCEOFCHILDREN", T.StringType()),
    ("DEMO_PERSONMARITALSTATUS", T.StringType()),
    ("PROP_OWNERSHIP_START_DATE", T.LongType()),
    ("PROP_PURCHASE_PRICE", T.DoubleType()),
    ("PROP_RESIDENTIAL_PROPS_OWNED", T.LongType()),
    ("PROP_COMMERCIAL_PROPS_OWNED", T.LongType()),
    ("IL_VIN", T.LongType()),
    ("IL_VETERANS", T.LongType()),
    ("IL_VOTERS", T.LongType()),
    ("IL_LANDLINE", T.LongType()),
    ("IL_CELL_PHONE", T.LongType()),
    ("DATETIME", T.StringType()),
    ("DOMAIN", T.StringType()),
    ("PAGE", T.StringType()),
    ("QUERY", T.StringType()),
    ("IPADDRESS", T.StringType()),
    ("PAGELEVELCATEGORY1", T.StringType()),
    ("PAGELEVELCATEGORY2", T.StringType()),
    ("GEOCITY", T.StringType()),
    ("GEOPOSTALCODE", T.LongType()),
    ("GEOLAT", T.DoubleType()),
    ("GEOLONG", T.DoubleType()),
]

SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_COLUMNS])
SOURCE_COLUMN_NAMES = [n for n, _ in SOURCE_COLUMNS]


@dataclass(frozen=True)
class TableDef:
    """A layer table: its columns, declared string lengths and keys."""

    name: str
    columns: list[tuple[str, T.DataType]]
    lengths: dict[str, int] = field(default_factory=dict)
    primary_key: str | None = None
    foreign_keys: list[tuple[str, str, str]] = field(default_factory=list)  # (column, parent, parent column)
    surrogate_key: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType(), T.TimestampNTZType()
DBL = T.DoubleType()

CONSUMERS = TableDef(
    "consumers",
    [("agrid20", S), ("agrid15", S), ("first_name", S), ("last_name", S), ("email", S),
     ("md5_email", S), ("sha256_email", S)],
    lengths={"agrid20": 50, "agrid15": 50, "first_name": 100, "last_name": 100, "email": 255,
             "md5_email": 32, "sha256_email": 64},
    primary_key="agrid20",
)

ADDRESSES = TableDef(
    "addresses",
    [("address_id", L), ("agrid20", S), ("street_address", S), ("city", S), ("state", S), ("zip", S),
     ("zip4", S), ("barcode", S), ("dpv", S), ("load_date", D), ("update_date", D), ("ncoa_date", D)],
    lengths={"agrid20": 50, "street_address": 255, "city": 100, "state": 2, "zip": 10, "zip4": 10,
             "barcode": 50, "dpv": 10},
    primary_key="address_id",
    foreign_keys=[("agrid20", "consumers", "agrid20")],
    surrogate_key="address_id",
)

DEMOGRAPHICS = TableDef(
    "demographics",
    [("agrid20", S), ("estimated_income_code", S), ("homeowner_probability", S),
     ("length_of_residence", I), ("presence_of_children", S), ("marital_status", S)],
    lengths={"agrid20": 50, "estimated_income_code": 10, "homeowner_probability": 10,
             "presence_of_children": 1, "marital_status": 1},
    primary_key="agrid20",
    foreign_keys=[("agrid20", "consumers", "agrid20")],
)

PROPERTIES = TableDef(
    "properties",
    [("agrid20", S), ("ownership_start_date", D), ("purchase_price", T.DecimalType(15, 2)),
     ("residential_props_owned", I), ("commercial_props_owned", I)],
    lengths={"agrid20": 50},
    primary_key="agrid20",
    foreign_keys=[("agrid20", "consumers", "agrid20")],
)

DEVICES = TableDef(
    "devices",
    [("device_id", S), ("device_type", S)],
    lengths={"device_id": 100, "device_type": 50},
    primary_key="device_id",
)

WEB_ACTIVITY = TableDef(
    "web_activity",
    [("activity_id", L), ("agrid20", S), ("device_id", S), ("activity_timestamp", TS), ("domain", S),
     ("page", S), ("query_string", S), ("ip_address", S), ("page_level_cat1", S), ("page_level_cat2", S)],
    lengths={"agrid20": 50, "device_id": 100, "domain": 255, "ip_address": 45,
             "page_level_cat1": 100, "page_level_cat2": 100},
    primary_key="activity_id",
    foreign_keys=[("agrid20", "consumers", "agrid20"), ("device_id", "devices", "device_id")],
    surrogate_key="activity_id",
)

GEO_LOCATION = TableDef(
    "geo_location",
    [("geo_id", L), ("activity_id", L), ("geo_city", S), ("geo_postal_code", S),
     ("geo_lat", T.DecimalType(10, 8)), ("geo_long", T.DecimalType(11, 8))],
    lengths={"geo_city": 100, "geo_postal_code": 10},
    primary_key="geo_id",
    foreign_keys=[("activity_id", "web_activity", "activity_id")],
    surrogate_key="geo_id",
)

INTERESTS = TableDef(
    "interests",
    [("agrid20", S), ("il_vin", B), ("il_veterans", B), ("il_voters", B), ("il_landline", B),
     ("il_cell_phone", B)],
    lengths={"agrid20": 50},
    primary_key="agrid20",
    foreign_keys=[("agrid20", "consumers", "agrid20")],
)

DIM_DATE = TableDef(
    "dim_date",
    [("Date_ID", I), ("Full_Date", D), ("Year", I), ("Month", I), ("Quarter", I), ("DayOfWeek", I)],
    primary_key="Date_ID",
)

DIM_CONSUMER = TableDef(
    "dim_consumer",
    [("Consumer_ID", L), ("FirstName", S), ("LastName", S), ("Email", S), ("Income_Code", S),
     ("MaritalStatus", S), ("Is_Veteran", S)],
    lengths={"Is_Veteran": 1},
    primary_key="Consumer_ID",
    surrogate_key="Consumer_ID",
)

DIM_GEOGRAPHY = TableDef(
    "dim_geography",
    [("Geo_ID", L), ("City", S), ("State", S), ("Zip", S), ("Latitude", DBL), ("Longitude", DBL)],
    primary_key="Geo_ID",
    surrogate_key="Geo_ID",
)

DIM_SOURCE = TableDef(
    "dim_source",
    [("Source_ID", L), ("Domain", S), ("Category", S)],
    primary_key="Source_ID",
    surrogate_key="Source_ID",
)

FACT_MARKETING = TableDef(
    "fact_marketing",
    [("Fact_ID", L), ("Consumer_ID", L), ("Geo_ID", L), ("Source_ID", L), ("Purchase_Price", DBL),
     ("Visit_Timestamp", TS), ("User_Visit_Rank", L)],
    primary_key="Fact_ID",
    surrogate_key="Fact_ID",
)

# Load order of the normalised layer; parents come before the tables that point at them.
NORMALISED_TABLES: list[TableDef] = [
    CONSUMERS, DEVICES, ADDRESSES, DEMOGRAPHICS, PROPERTIES, INTERESTS, WEB_ACTIVITY, GEO_LOCATION,
]
STAR_TABLES: list[TableDef] = [DIM_DATE, DIM_CONSUMER, DIM_GEOGRAPHY, DIM_SOURCE, FACT_MARKETING]
ALL_TABLES: dict[str, TableDef] = {t.name: t for t in NORMALISED_TABLES + STAR_TABLES}

# Declared lengths of the source columns, taken from the layer column each one is written to.
# Numeric codes are measured as their plain decimal text.
SOURCE_LENGTH_LIMITS: dict[str, int] = {
    "AGRID20": 50, "AGRID15": 50,
    "FIRST_NAME": 100, "LAST_NAME": 100, "CITY": 100, "GEOCITY": 100,
    "PAGELEVELCATEGORY1": 100, "PAGELEVELCATEGORY2": 100,
    "EMAIL": 255, "ADDRESS": 255, "DOMAIN": 255,
    "MD5_EMAIL": 32, "SHA256_EMAIL": 64,
    "DEVICEID": 100, "DEVICETYPE": 50,
    "STATE": 2,
    "ZIP": 10, "DEMO_ESTIMATEDINCOMECODE": 10, "DEMO_HOMEOWNERPROBABILITYMODEL": 10,
    "DEMO_PRESENCEOFCHILDREN": 1, "DEMO_PERSONMARITALSTATUS": 1,
    "IPADDRESS": 45,
    "ZIP4": 10, "DPV": 10, "GEOPOSTALCODE": 10, "BARCODE": 50,
}
