"""Daily briefing: one row of figures per portfolio, advice, and a Markdown text.

The market-wide inputs (latest regime, latest macro move) are single rows; they
are attached to every portfolio as scalar subqueries, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRIEFING_COLUMNS = [
    "portfolio_id", "as_of_date", "regime", "market_vol", "top_contributors",
    "var_95", "cvar_95", "cash_rate", "cash_rate_change", "aud_usd",
]


def briefing_inputs(portfolios: DataFrame, regime: DataFrame, top_sectors: DataFrame, risk: DataFrame, macro: DataFrame) -> DataFrame:
    """One row per portfolio with the figures the briefing prints."""
    r = regime.select(F.struct("date", "regime", "market_vol").alias("r")).scalar()
    m = macro.select(F.struct("cash_rate", "cash_rate_change", "aud_usd").alias("m")).scalar()
    contrib = top_sectors.groupBy("portfolio_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.col("sector").alias("name"), "pct"))),
            lambda e: F.struct(e["name"].alias("name"), e["pct"].alias("pct")),
        ).alias("top_contributors")
    )
    empty = F.array().cast("array<struct<name:string,pct:double>>")
    out = (
        portfolios.select("portfolio_id")
        .join(contrib, "portfolio_id", "left")
        .join(risk.select("portfolio_id", "var_95", "cvar_95"), "portfolio_id", "left")
    )
    return out.select(
        "portfolio_id",
        r["date"].alias("as_of_date"),
        F.coalesce(r["regime"], F.lit("Unknown")).alias("regime"),
        r["market_vol"].alias("market_vol"),
        F.coalesce("top_contributors", empty).alias("top_contributors"),
        "var_95",
        "cvar_95",
        m["cash_rate"].alias("cash_rate"),
        m["cash_rate_change"].alias("cash_rate_change"),
        m["aud_usd"].alias("aud_usd"),
    )


def with_actions(inputs: DataFrame) -> DataFrame:
    """Add the advice category: cut exposure in Stress, watch the top sector when Elevated, else hold."""
    action = (
        F.when(F.col("regime") == "Stress", F.lit("reduce_exposure"))
        .when(F.col("regime") == "Elevated", F.lit("monitor_top_contributor"))
        .otherwise(F.lit("hold"))
    )
    first = F.get("top_contributors", 0)["name"]
    return inputs.withColumns({"action": action, "focus_sector": F.when(action == "monitor_top_contributor", first)})


def action_items(inputs: DataFrame) -> DataFrame:
    """Advice category per portfolio, with the sector to watch."""
    return with_actions(inputs).select("portfolio_id", "action", "focus_sector")


def pct(c, digits: int):
    return F.concat(F.format_number(F.col(c) * 100 if isinstance(c, str) else c * 100, digits), F.lit("%"))


def briefing_text(inputs: DataFrame, market_name: str = "market", rate_name: str = "cash rate") -> DataFrame:
    """Markdown briefing per portfolio; lines without data are left out."""
    i = with_actions(inputs)
    title = F.concat(F.lit("# Daily risk briefing - "), F.date_format("as_of_date", "dd MMM yyyy"), F.lit("\n"))
    regime = F.concat(
        F.lit(f"**{market_name.capitalize()} regime:** "),
        F.col("regime"),
        F.coalesce(F.concat(F.lit(" (average volatility "), pct("market_vol", 1), F.lit(")")), F.lit("")),
    )
    names = F.transform(
        "top_contributors", lambda e: F.concat(e["name"], F.lit(" ("), F.format_number(e["pct"] * 100, 0), F.lit("%)"))
    )
    contributors = F.when(F.size("top_contributors") > 0, F.concat(F.lit("**Top risk contributors:** "), F.array_join(names, ", ")))
    var = F.when(
        F.col("var_95").isNotNull() & F.col("cvar_95").isNotNull(),
        F.concat(F.lit("**1-day 95% VaR:** "), pct("var_95", 1), F.lit(" | **CVaR:** "), pct("cvar_95", 1)),
    )
    move = F.when(F.col("cash_rate_change") > 0, F.lit(" (raised by ")).when(F.col("cash_rate_change") < 0, F.lit(" (lowered by "))
    rate = F.when(
        F.col("cash_rate").isNotNull(),
        F.concat(
            F.lit(f"{rate_name} "), F.format_number("cash_rate", 2), F.lit("%"),
            F.coalesce(F.concat(move, F.format_number(F.abs("cash_rate_change"), 2), F.lit(")")), F.lit("")),
        ),
    )
    fx = F.when(F.col("aud_usd").isNotNull(), F.concat(F.lit("AUD/USD "), F.format_number("aud_usd", 4)))
    macro = F.when(rate.isNotNull() | fx.isNotNull(), F.concat(F.lit("**Macro:** "), F.concat_ws(", ", rate, fx)))
    advice = (
        F.when(F.col("action") == "reduce_exposure", F.lit("Stress regime: trim gross exposure and review hedges."))
        .when(
            F.col("action") == "monitor_top_contributor",
            F.coalesce(
                F.concat(F.lit("Elevated regime: keep a close watch on "), F.col("focus_sector"), F.lit(", the largest risk contributor.")),
                F.lit("Elevated regime: keep a close watch on the largest risk contributors."),
            ),
        )
        .otherwise(F.lit("No regime stress: keep positioning unchanged."))
    )
    action = F.concat(F.lit("**Action:** "), advice)
    text = F.concat_ws("\n", title, regime, contributors, var, macro, action)
    return i.select("portfolio_id", "as_of_date", text.alias("briefing"))
