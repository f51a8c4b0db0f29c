"""Schema definitions for the input and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# Amounts are decimals so that sums are deterministic regardless of task completion order.
AMOUNT = DecimalType(18, 6)
AMOUNT_SUM = DecimalType(38, 6)
MONEY = DecimalType(20, 2)
MONEY_SUM = DecimalType(38, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return ``base`` with the given columns appended."""
    return StructType([*base, *schema(**columns)])


def drop_fields(base: StructType, *names: str) -> StructType:
    """Return ``base`` without the named fields."""
    return StructType([field for field in base if field.name not in names])


def conform_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match a schema, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        )
    )


def empty_dataframe(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_schema(spark.sql("SELECT 1 LIMIT 0"), target_schema)


_NAME_FIELDS = dict(account=TEXT, campaign=TEXT, adgroup=TEXT)
_LOOKUP_NAME_FIELDS = dict(account_name=TEXT, campaign_name=TEXT, adgroup_name=TEXT)
_ID_FIELDS = dict(campaign_id=LONG, adgroup_id=LONG)
_ADGROUP_DAY_FIELDS = dict(day=DATE, **_NAME_FIELDS, **_ID_FIELDS, device=TEXT)
_REGION_DAY_FIELDS = dict(day=DATE, country=TEXT, region_id=LONG)
_TRAFFIC_FIELDS = dict(impressions=LONG, clicks=LONG)
_LTV_FIELDS = dict(ltr_12m=MONEY, costs_12m=MONEY, ltv_12m=MONEY)
_DAILY_SPEND_FIELDS = dict(
    day=DATE,
    engine=TEXT,
    **_NAME_FIELDS,
    **_TRAFFIC_FIELDS,
    cost=AMOUNT_SUM,
    conversions=AMOUNT_SUM,
)

REPORT_LINES = schema(
    file_id=LONG, report=TEXT, exported_at=TIME, line_no=LONG, line=TEXT
)
ADGROUP_STAGE = schema(
    **_ADGROUP_DAY_FIELDS,
    **_TRAFFIC_FIELDS,
    avg_pos=AMOUNT,
    conversions=AMOUNT,
    cost=AMOUNT,
    currency=TEXT,
    engine=TEXT,
    impression_share=AMOUNT,
    loaded_at=TIME,
)
SLOT_STAGE = schema(
    **_ADGROUP_DAY_FIELDS,
    currency=TEXT,
    engine=TEXT,
    slot=TEXT,
    **_TRAFFIC_FIELDS,
    conversions=AMOUNT,
    cost=AMOUNT,
    position=AMOUNT,
    loaded_at=TIME,
)
QUALITY_STAGE = schema(
    **_ADGROUP_DAY_FIELDS, engine=TEXT, impressions=LONG, wqs=LONG, loaded_at=TIME
)
GEO_STAGE = schema(
    month=DATE,
    country_id=LONG,
    **_NAME_FIELDS,
    **_ID_FIELDS,
    clicks=LONG,
    conversions=AMOUNT,
    cost=AMOUNT,
    currency=TEXT,
    engine=TEXT,
    country_code=TEXT,
    loaded_at=TIME,
)
AD_ELEMENTS = schema(
    feed=TEXT, **_LOOKUP_NAME_FIELDS, **_ID_FIELDS, ad_id=LONG, loaded_at=TIME
)

INPUT_SCHEMAS = {
    "report_lines": REPORT_LINES,
    "adgroup_stage": ADGROUP_STAGE,
    "slot_stage": SLOT_STAGE,
    "quality_stage": QUALITY_STAGE,
    "ad_elements": AD_ELEMENTS,
    "first_visits": schema(
        id_user=LONG,
        date_user_created=TIME,
        first_successful_payment_transferred=TIME,
        url_first_visit=TEXT,
        attr_category_level_2=TEXT,
        attr_category_level_3=TEXT,
        creation_platform=TEXT,
        cntry_first_address=TEXT,
    ),
    "touches": schema(
        user_id=LONG,
        source=TEXT,
        medium=TEXT,
        campaign=TEXT,
        content=TEXT,
        first_paid_touch=DOUBLE,
        even_weights=DOUBLE,
        first_team_touch=DOUBLE,
        touched_at=TIME,
    ),
    "user_meta": schema(
        user_id=LONG, profile_country=TEXT, transfer_date=TIME, profile_type=TEXT
    ),
    "user_ltv": schema(id_user=LONG, model=TEXT, **_LTV_FIELDS),
    "ad_accounts": schema(customer_id=LONG, name=TEXT, engine=TEXT),
    "fx_rates": schema(from_currency_id=LONG, rate=AMOUNT, currency=TEXT),
    "geo_codes": schema(country_id=LONG, country_code=TEXT, iso_3=TEXT),
    "region_spend": schema(
        **_REGION_DAY_FIELDS, engine=TEXT, cost=AMOUNT, currency=TEXT
    ),
    "region_users": schema(**_REGION_DAY_FIELDS, new_users=LONG),
}

ADGROUP_REPORT = drop_fields(ADGROUP_STAGE, "impression_share")
APP_ELEMENTS = drop_fields(AD_ELEMENTS, "adgroup_name", "adgroup_id", "ad_id")
ELEMENTS = drop_fields(AD_ELEMENTS, "loaded_at")

ADGROUP_FACTS = schema(
    **_ADGROUP_DAY_FIELDS,
    **_TRAFFIC_FIELDS,
    avg_pos=AMOUNT,
    conversions=AMOUNT,
    cost_gbp=AMOUNT,
    engine=TEXT,
    impression_share=AMOUNT,
)
SLOT_FACTS = schema(
    **_ADGROUP_DAY_FIELDS,
    engine=TEXT,
    slot=TEXT,
    **_TRAFFIC_FIELDS,
    cost=AMOUNT,
    conversions=AMOUNT,
    position=AMOUNT,
)
QUALITY_FACTS = drop_fields(QUALITY_STAGE, "loaded_at")
GEO_FACTS = schema(
    month=DATE,
    code2=TEXT,
    code3=TEXT,
    **_NAME_FIELDS,
    **_ID_FIELDS,
    clicks=LONG,
    conversions=AMOUNT,
    cost_gbp=AMOUNT,
    engine=TEXT,
)

# Schemas for the union of several feeds or fact tables; columns missing from a source are null.
ALL_FEEDS = schema(
    **dict(
        target=TEXT,
        day=DATE,
        month=DATE,
        engine=TEXT,
        feed=TEXT,
        **_NAME_FIELDS,
        **_ID_FIELDS,
    ),
    **dict(
        ad_id=LONG,
        country_id=LONG,
        country_code=TEXT,
        device=TEXT,
        slot=TEXT,
        **_TRAFFIC_FIELDS,
    ),
    **dict(avg_pos=AMOUNT, position=AMOUNT, wqs=LONG, conversions=AMOUNT),
    **dict(cost=AMOUNT, currency=TEXT, loaded_at=TIME),
)
ALL_FACTS = schema(
    **dict(
        feed=TEXT,
        day=DATE,
        engine=TEXT,
        **_NAME_FIELDS,
        **_ID_FIELDS,
        device=TEXT,
        slot=TEXT,
        **_TRAFFIC_FIELDS,
    ),
    **dict(avg_pos=AMOUNT, position=AMOUNT, wqs=LONG, conversions=AMOUNT),
    **dict(cost_gbp=AMOUNT, impression_share=AMOUNT, loaded_at=TIME),
)

VISIT_ATTRIBUTION = schema(
    user_id=LONG,
    date_user_created=TIME,
    first_successful_payment_transferred=TIME,
    url_first_visit=TEXT,
    engine=TEXT,
    creative_id=LONG,
    **_ID_FIELDS,
    **_LOOKUP_NAME_FIELDS,
    creation_platform=TEXT,
    cntry_first_address=TEXT,
)
TOUCH_ATTRIBUTION = schema(
    user_id=LONG,
    first_successful_payment_transferred=TIME,
    engine=TEXT,
    **_ID_FIELDS,
    **_LOOKUP_NAME_FIELDS,
    creation_platform=TEXT,
    profile_country=TEXT,
    **_LTV_FIELDS,
    first_paid_touch=DOUBLE,
    even_weights=DOUBLE,
    first_team_touch=DOUBLE,
    business=INT,
    content=TEXT,
)

VISIT_SUMMARY = schema(
    **_DAILY_SPEND_FIELDS, mnu=LONG, wpos=AMOUNT_SUM, device=TEXT, wis=AMOUNT_SUM
)
MAIN_SUMMARY = schema(
    **_DAILY_SPEND_FIELDS,
    new_users=DOUBLE,
    wpos=AMOUNT_SUM,
    device=TEXT,
    wis=AMOUNT_SUM,
    business_users=LONG,
    impressions_qs=LONG,
    wqs=LONG,
    top_page_impressions=LONG,
    top_page_clicks=LONG,
    top_page_cost=AMOUNT_SUM,
    top_page_conversions=AMOUNT_SUM,
    top_page_wpos=AMOUNT_SUM,
    ltr_12m=MONEY_SUM,
    costs_12m=MONEY_SUM,
    ltv_12m=MONEY_SUM,
)
VALUE_REPORT = schema(
    engine=TEXT,
    account=TEXT,
    campaign=TEXT,
    device=TEXT,
    clicks=LONG,
    cost_gbp=AMOUNT_SUM,
    conversions=AMOUNT_SUM,
    new_users=LONG,
    ltr12=MONEY_SUM,
    ltrres12=MONEY_SUM,
    costs_12m=MONEY_SUM,
    costs_12m_resp=MONEY_SUM,
)

# Name of the first-payment timestamp column in the visits table and both attribution tables.
PAID_AT = "first_successful_payment_transferred"
