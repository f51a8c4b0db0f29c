"""Filter rules for the ad accounts that each feed may load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.text import has
from clickledger.operators.joins import join_lookup


@dataclass(frozen=True)
class AccountRule:
    """An account filter by engine and by case-insensitive include/exclude phrases in the name."""

    engine: str | None = None
    include: str | None = None
    exclude: str | None = None


# Manager accounts (MCC) duplicate the metrics of their child accounts.
SPENDING_ACCOUNTS = AccountRule(exclude="MCC")
GOOGLE_ACCOUNTS = AccountRule("google", exclude="MCC")
APP_SPEND_ACCOUNTS = AccountRule("google", include="Universal App Campaign")
APP_NAME_ACCOUNTS = AccountRule("google", include="App Campaign", exclude="MCC")
BING_ACCOUNTS = AccountRule("bing")


def select_accounts(accounts: DataFrame, rule: AccountRule) -> DataFrame:
    """Return the accounts that have a non-null name and match ``rule``."""
    name = F.col("name")
    predicate = name.isNotNull()
    if rule.engine:
        predicate &= F.col("engine") == rule.engine
    if rule.include:
        predicate &= has(name, rule.include)
    if rule.exclude:
        predicate &= ~has(name, rule.exclude)
    return accounts.filter(predicate)


def filter_by_accounts(
    df: DataFrame, accounts: DataFrame, rule: AccountRule
) -> DataFrame:
    """Keep rows whose ``account`` exactly matches the name of an account allowed by ``rule``."""
    allowed_names = select_accounts(accounts, rule).select(
        F.col("name").alias("account")
    )
    return join_lookup(df, allowed_names, ["account"], "semi")
