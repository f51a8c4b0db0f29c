"""Generate small synthetic input tables with ties, nulls, duplicates and malformed text."""

import random
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path

from clickledger.schemas import PAID_AT
from clickledger.sources.layouts import LAYOUTS
from tests.support import write_inputs

APP_ACCOUNT = "UK | Consumer | Universal App Campaigns | English"
APP_CAMPAIGN = "UK | Consumer | iOS Universal App Campaign | English"
ACCOUNTS = ["Shop", "Total Reach", 'Lab, "x"', "Top mCc", APP_ACCOUNT, "UNKNOWN"]
NAMES = [
    *("Brand", "brand ", "", "NA", "null", "\\N", 'a,"b"', "t\tb\\"),
    *("größe", "～", "😀", "UNKNOWN"),
]
MALFORMED_NUMBERS = [
    "",
    " --",
    "n/a",
    "1,204",
    "+1",
    "1.",
    ".5",
    "1e3",
    " 1",
    "٣",
    "9" * 20,
]
MALFORMED_DATES = [
    "2018-02-30",
    "2018-3-7",
    "28/03/2018",
    "Unassigned",
    "",
    "2018-03-30 ",
]
ID_STRINGS = [
    *(
        "1___1",
        "1___2",
        "x_2___1_b",
        "02___002",
        "1___",
        "___2",
        "___",
        "a___b 1___1",
        "1____2",
    ),
    *(
        "1__2",
        "9" * 19 + "___1",
        "0___0",
        "1",
        "2",
        "",
        "{id}",
        "Quora 1___1",
        "1___2#x",
        "1\n",
    ),
]
QUERY_STRINGS = [
    *(
        "campaignid=1&adgroupid=2",
        "campaignid=1",
        "adgroupid=1",
        "campaignid=#x&adgroupid=1#y",
    ),
    *(
        "creative=1",
        "xcreative=2",
        "creative=1#top",
        "creative={c}",
        "campaignid=1campaignid=2",
    ),
    *(
        "utm_source=google",
        "UTM-source=Bing",
        "campaignid=",
        "CAMPAIGNID=1",
        "campaignid=0",
    ),
]
PAGE_URLS = [
    *("https://a.example", "https://a.example/", "http://a.example/Buy//"),
    *("/buy", "", "a://b://c/d"),
]

# Start and end dates of the lookback windows, plus the day before and after each.
BOUNDARY_DATES = [
    date(2018, month, day) + timedelta(offset)
    for month, days in {1: [30], 2: [15, 19], 3: [1, 7, 14, 21, 24, 30]}.items()
    for day in days
    for offset in (-1, 0, 1)
]
TIMES_OF_DAY = [
    timedelta(seconds=s) for s in (0, 0, 1e-6, 1800, 3600.000001, 9000, 86_399.999999)
]


class _RandomDataGenerator(random.Random):
    def maybe(self, *options: object) -> object:
        """Return a random option or occasionally None, favouring the first two so keys collide."""
        draw = self.random()
        return (
            None if draw < 0.06 else self.choice(options[:2] if draw < 0.6 else options)
        )

    def time(self, days: list[date] = BOUNDARY_DATES) -> datetime:
        return datetime.combine(self.choice(days), datetime.min.time()) + self.choice(
            TIMES_OF_DAY
        )

    def amount(self) -> object:
        return self.maybe(self.randint(1, 10**8) / 10**6, 2.5, 0, -1.000001, 0.000005)

    def money(self) -> object:
        return self.maybe(self.randint(1, 10**5) / 100, 10, 0, -3.5)

    def user(self) -> int:
        return 1 if self.random() < 0.1 else self.randint(2, 120)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_staged_row(dice: _RandomDataGenerator, **measures: object) -> dict:
    day = dice.choice(
        BOUNDARY_DATES
        + [date(2018, 3, 1) + timedelta(offset) for offset in range(30)] * 2
    )
    return dict(
        day=day,
        engine=dice.choice(["google", "google", "bing"]),
        account=dice.maybe("Shop", "Shop", *ACCOUNTS),
        campaign=dice.maybe("Brand", *NAMES, APP_CAMPAIGN, "line\r\nbreak"),
        adgroup=dice.maybe("Brand", "", *NAMES),
        campaign_id=dice.maybe(1, 2, 0, 3),
        adgroup_id=dice.maybe(1, 2, 0, 3),
        device=dice.maybe("Computers", "MOBILE devices", "Tablets"),
        impressions=dice.maybe(dice.randint(1, 900), 100, 0),
        loaded_at=datetime.fromordinal(day.toordinal())
        + timedelta(dice.choice([1, 1.5, 7, 9])),
        **measures,
    )


def _spend(dice: _RandomDataGenerator, **extra_fields: object) -> dict:
    return _generate_staged_row(
        dice,
        clicks=dice.maybe(dice.randint(1, 40), 5, 0),
        conversions=dice.amount(),
        cost=dice.amount(),
        currency=dice.maybe("USD", "GBP", "usd", "EUR", "XXX"),
        **extra_fields,
    )


def _generate_report_field(
    dice: _RandomDataGenerator, column: str, export_date: date
) -> str:
    if column in ("day", "month"):
        day = export_date - timedelta(
            dice.choice([1, 1, 1, 1, 0, 2, 7, 8, 68, 69, 150])
        )
        day = day.replace(day=1) if column == "month" else day
        return dice.choice(MALFORMED_DATES) if dice.random() < 0.05 else str(day)
    values_by_column = {
        "account": ["Shop", APP_ACCOUNT, *ACCOUNTS, "Unlisted", "AD_PERFORMANCE (x)"],
        "campaign": NAMES,
        "adgroup": NAMES,
        "keyword": [
            "pay",
            '"PAY"',
            "[pay  now ]",
            "+pay +now",
            "+",
            "Größe",
            "pay\tnow",
        ],
        "device": ["Computer", "Smartphone", "Tablet", "tablet", "Mobile"],
        "currency": ["USD", "GBP", "usd"],
        "slot": ["Search: Top", "top", "Other"],
        "status": ["ENABLED", "REMOVED", "removed"],
    }
    if column in values_by_column:
        return dice.maybe(*values_by_column[column]) or ""
    if dice.random() < 0.04:
        return dice.choice(MALFORMED_NUMBERS)
    return dice.choice(
        ["1", "2"] * 3 + ["3", "0", "-1", "2.7", "002", "-0.0000005", "1.2345675"]
    )


def _format_csv_line(dice: _RandomDataGenerator, fields: list[str]) -> str:
    def format_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text or dice.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, fields))


def _generate_report_file(
    dice: _RandomDataGenerator, columns: tuple[str, ...], export_date: date
) -> list[str]:
    lines = []
    for _ in range(dice.randint(1, 120)):
        fields = [
            _generate_report_field(dice, column, export_date) for column in columns
        ]
        header_footer_rows = [
            [""],
            ["A, title"],
            [columns[0].title(), *columns[1:]],
            ["Total", *fields[1:]],
        ]
        edge_case_rows = [
            *header_footer_rows,
            ["Total", "1"],
            ["Day"],
            fields[:-1],
            [*fields, ""],
        ]
        lines.append(
            _format_csv_line(
                dice, dice.choice(edge_case_rows) if dice.random() < 0.25 else fields
            )
        )
    return lines


def _generate_report_lines(dice: _RandomDataGenerator) -> list[dict]:
    rows, file_ids = [], count(1)
    for report, columns in {**LAYOUTS, "other": ("day", "clicks")}.items():
        for _ in range(4):
            exported_at = dice.time(BOUNDARY_DATES[-3:])
            lines = _generate_report_file(dice, columns, exported_at.date())
            for content in dice.choice(
                [[lines], [lines], [lines, lines], [lines, lines[::-1]]]
            ):
                file_metadata = dict(
                    file_id=next(file_ids), report=report, exported_at=exported_at
                )
                line_numbers = count(1, dice.choice([1, 700]))
                rows += [
                    dict(file_metadata, line_no=n, line=line)
                    for n, line in zip(line_numbers, content)
                ]
    dice.shuffle(rows)
    return rows


def _generate_element(dice: _RandomDataGenerator) -> dict:
    return dict(
        feed=dice.choice(["google", "google", "bing", "app", "other"]),
        account_name=dice.maybe("Shop", "Shop", "Total Reach", APP_ACCOUNT),
        campaign_name=dice.maybe("Brand", "Brand", *NAMES),
        adgroup_name=dice.maybe("Brand", "Brand", *NAMES),
        campaign_id=dice.maybe(1, 2, 0, *range(3, 20)),
        adgroup_id=dice.maybe(1, 2, 0),
        ad_id=dice.maybe(1, 2, *range(3, 30)),
        loaded_at=dice.time(BOUNDARY_DATES[::3]),
    )


def _generate_visit(dice: _RandomDataGenerator) -> dict:
    engine = dice.choice(
        ["Google ", "bing", "Plumbing ", "Mobile App ", "Paid mobile app", ""]
    )
    url = (
        dice.choice(PAGE_URLS)
        + dice.choice("??#")
        + "&".join(dice.sample(QUERY_STRINGS, 2))
    )
    return {
        "id_user": dice.user(),
        "date_user_created": dice.maybe(dice.time()),
        PAID_AT: dice.maybe(dice.time()),
        "url_first_visit": dice.maybe(url),
        "attr_category_level_2": dice.maybe(
            "Paid Search", "Paid Search", "paid search"
        ),
        "attr_category_level_3": dice.maybe(engine, engine + dice.choice(ID_STRINGS)),
        "creation_platform": dice.maybe(
            "Web", "iOS App", "Android App", "ios app", "MOBILE Web"
        ),
        "cntry_first_address": dice.maybe(
            *"GBR FRA BRA CAN SGP AUS gbr".split(), "", None
        ),
    }


def _generate_touch(dice: _RandomDataGenerator) -> dict:
    weight_columns = ("first_paid_touch", "even_weights", "first_team_touch")
    return dict(
        user_id=dice.maybe(dice.user(), dice.user(), 1),
        source=dice.maybe(
            "google", "BingAds", "UAC", "quora_uac", "bing_uac", "app", "Other", ""
        ),
        medium=dice.maybe(
            "cpc", "cpc", "cpc", "CPC", "organic", "direct", "email", "other"
        ),
        campaign=dice.maybe(*ID_STRINGS),
        content=dice.maybe("a", "b"),
        touched_at=dice.maybe(dice.time(BOUNDARY_DATES + [date(2018, 3, 11)] * 3)),
        **{
            column: dice.maybe(0.0, 1.0, 0.5, 0.25, -0.5, 1.5)
            for column in weight_columns
        },
    )


def _generate_profile(dice: _RandomDataGenerator) -> dict:
    return dict(
        user_id=dice.user(),
        profile_country=dice.maybe("GBR", "NAM", "UNKNOWN", "FRA"),
        transfer_date=dice.maybe(dice.time()),
        profile_type=dice.maybe("personal", "business", "Business"),
    )


def _generate_region_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    """Generate regional user and spend rows.

    Spend has staggered start dates and occasional gaps, mostly of about two weeks.
    """
    spend_rows = []
    user_rows = []
    calendar = [date(2017, 12, 1) + timedelta(day) for day in range(123)]
    for country, region in product(["GBR", "FRA", None], [1, 2, 3, 4, None]):
        region_key = dict(country=country, region_id=region)
        for day in dice.choices(calendar, k=110):
            user_rows.append(
                dict(region_key, day=day, new_users=dice.maybe(dice.randrange(9), 0))
            )
        for engine in ("google", "bing"):
            day_index = dice.choice([0, 0, 1, 40])
            while day_index < len(calendar):
                cost_fields = dict(
                    cost=dice.amount(), currency=dice.maybe("USD", "GBP", "usd")
                )
                spend_rows.append(
                    dict(
                        region_key,
                        day=calendar[day_index],
                        engine=engine,
                        **cost_fields,
                    )
                )
                day_index += dice.choice([13, 14, 15, 30] + [0] * 10 + [1] * 250)
    return dict(region_spend=dice.with_copies(spend_rows), region_users=user_rows)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Generate all input tables and write them to the data directory."""
    rng = _RandomDataGenerator(seed)

    def generate_table(num_rows: int, row_factory) -> list[dict]:
        return rng.with_copies([row_factory(rng) for _ in range(num_rows)])

    accounts = [(name, "google") for name in [*ACCOUNTS, "Shop", None]] + [
        ("Shop", "bing")
    ]
    rates = [
        (1, 0.9, "EUR"),
        (2, 0.8, "EUR"),
        (3, 0.5, "USD"),
        (4, None, "GBP"),
        (5, 2, None),
    ]
    countries = [(1, "GB", "GBR"), (2, "NA", "NAM"), (0, None, None)]
    return write_inputs(
        data_dir,
        report_lines=_generate_report_lines(rng),
        adgroup_stage=generate_table(
            2500, lambda gen: _spend(gen, avg_pos=gen.amount(), impression_share=0.5)
        ),
        slot_stage=generate_table(
            900, lambda gen: _spend(gen, slot=gen.choice(["Top", "top"]), position=1.5)
        ),
        quality_stage=generate_table(
            600, lambda gen: _generate_staged_row(gen, wqs=gen.maybe(700, 30))
        ),
        ad_elements=generate_table(250, _generate_element),
        first_visits=generate_table(300, _generate_visit),
        touches=generate_table(2500, _generate_touch),
        user_meta=generate_table(130, _generate_profile),
        user_ltv=[
            dict(
                id_user=user_id,
                model=model,
                ltr_12m=rng.money(),
                costs_12m=1,
                ltv_12m=rng.money(),
            )
            for user_id in range(1, 120)
            for model in ("standard", "responsive", "prior")
            if rng.random() < 0.85
        ],
        ad_accounts=[
            dict(customer_id=i, name=name, engine=engine)
            for i, (name, engine) in enumerate(accounts)
        ],
        fx_rates=[
            dict(from_currency_id=i, rate=rate, currency=currency)
            for i, rate, currency in rates
        ],
        geo_codes=[
            dict(zip(("country_id", "country_code", "iso_3"), row)) for row in countries
        ],
        **_generate_region_tables(rng),
    )
