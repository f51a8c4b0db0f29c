"""Row factories for synthetic users, attributed by default to Google ad group 1___2."""

from clickledger.operators.names import NAME_COLUMNS
from clickledger.schemas import PAID_AT


def make_element(names=("A", "C", "G"), **overrides):
    row = dict(feed="google", campaign_id=1, adgroup_id=2, loaded_at="2018-01-01")
    return {**row, **dict(zip(NAME_COLUMNS, names)), **overrides}


def make_visit(user, paid_at, category="Google 1___2", url=None, **overrides):
    return {
        "id_user": user,
        PAID_AT: paid_at,
        "attr_category_level_2": "Paid Search",
        "attr_category_level_3": category,
        "url_first_visit": url,
        **overrides,
    }


def make_touch(user, **overrides):
    row = dict(
        user_id=user,
        source="google",
        medium="cpc",
        campaign="1___2",
        first_paid_touch=1.0,
    )
    return {**row, **overrides}


def value(user, amount, model="standard"):
    return dict(id_user=user, model=model, ltr_12m=amount, ltv_12m=amount)


def payers(*payment_times):
    """Build rows for the three user tables, with one user per payment time and IDs starting at 0."""
    users = list(enumerate(payment_times))
    return dict(
        first_visits=[make_visit(user, paid_at) for user, paid_at in users],
        user_meta=[
            dict(user_id=user, transfer_date=paid_at) for user, paid_at in users
        ],
        touches=[make_touch(user) for user, _ in users],
    )
