"""Judging URLs by hand-written rules and by their host's record, with built-in functions only.

A host's share of bad pages is estimated by empirical Bayes. Its beta prior is centred on the rest
of its registered domain, whose prior is centred on the rest of its suffix, whose prior is centred
on all pages. The strength of each prior is fitted to how much the members of that level differ.
"""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.rows import ascii_lower, left_join_results, text_or_empty
from stakewatch.operators.joins import lookup_join
from stakewatch.operators.lineage import materialize

MAX_BAD_RATE = 0.5
# Posterior standard deviations between the mean and a one-sided 95% bound.
Z_SCORE = 1.645
# A prior counts as so many pages, at least and at most.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0
# Common public suffixes of two labels. Any last label is a suffix as well.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "site")


class Rule(NamedTuple):
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host() -> Column:
    """The host of ``url`` in lower case. It is empty for null, and for a text without ``://``."""
    return ascii_lower(F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1))


def url_path() -> Column:
    """What follows the host of ``url``, without query and fragment."""
    return F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)


def _normalize_host(host: Column) -> Column:
    """A host without user, port and final dot, none of which gives it a clean record."""
    return F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")


def _add_domain_levels(
    sites: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    def last_labels(count: int) -> Column:
        return F.substring_index("site", ".", -count)

    address = F.col("site").rlike(r"^[\d.]*$|^\[")
    compound = last_labels(2).isin(*compound_suffixes)
    suffix = (
        F.when(address, "").when(compound, last_labels(2)).otherwise(last_labels(1))
    )
    domain = (
        F.when(address, F.col("site"))
        .when(compound, last_labels(3))
        .otherwise(last_labels(2))
    )
    return sites.withColumns({"suffix": suffix, "domain": domain})


def _sum_label_counts(sites: DataFrame, *keys: str) -> DataFrame:
    return sites.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _prior_strengths(sites: DataFrame) -> dict[str, float]:
    """Each level's alpha plus beta, by the method of moments.

    Among k siblings with sizes n and total N, Pearson's statistic has the expectation
    ``k - 1 + correlation * (N - sum(n * n) / N - (k - 1))``, and a beta-binomial's correlation is
    ``1 / (alpha + beta + 1)``. A level without siblings to compare gets the weakest prior.
    """
    rooted = sites.filter("labelled > 0").withColumn("root", F.lit(""))
    suffixes, domains, hosts = (
        _sum_label_counts(rooted, parent, level).selectExpr(
            f"'{level}' AS level",
            f"{parent} AS parent",
            "double(labelled) n",
            "double(bad) bad",
        )
        for parent, level in zip(("root", *_LEVELS), _LEVELS)
    )
    families = (
        suffixes.union(domains)
        .union(hosts)
        .groupBy("level", "parent")
        .agg(
            F.expr("count(*) - 1").alias("freedom"),
            F.expr("sum(bad) / sum(n)").alias("rate"),
            F.expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n)").alias(
                "scatter"
            ),
            F.expr("sum(n) - sum(n * n) / sum(n)").alias("reach"),
        )
    )
    correlation = (
        "try_divide(sum(scatter / rate / (1 - rate) - freedom), sum(reach - freedom))"
    )
    telling = families.filter("freedom > 0 AND rate > 0 AND rate < 1")
    strengths = dict.fromkeys(_LEVELS, WEAKEST_PRIOR)
    for level, value in (
        telling.groupBy("level").agg(F.expr(correlation).alias("value")).collect()
    ):
        if value is not None:
            strengths[level] = max(
                WEAKEST_PRIOR, 1 / max(value, 1 / (STRONGEST_PRIOR + 1)) - 1
            )
    return strengths


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    deviations: float = Z_SCORE,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """The posterior of the share of bad pages, for every host in ``pages`` or ``outcomes``.

    ``outcomes`` has a ``url`` and whether that page was ``bad``. Each row counts, unless ``bad`` is
    null. The result has ``site, domain, suffix``, the ``labelled`` and ``bad`` pages, the
    posterior's ``alpha`` and ``beta``, its mean ``bad_rate``, and ``bad_rate_floor``, which lies
    ``deviations`` standard deviations lower.
    """
    site = _normalize_host(url_host()).alias("site")
    observed = outcomes.select(site, F.col("bad").cast("boolean"))
    counts = (
        observed.unionByName(pages.select(site), allowMissingColumns=True)
        .groupBy("site")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    )
    sites = materialize(_add_domain_levels(counts, compound_suffixes))
    strengths = _prior_strengths(sites)
    (overall,) = (
        _sum_label_counts(sites)
        .selectExpr("coalesce((bad + 0.5D) / (labelled + 1), 0.5D)")
        .first()
    )

    nested = sites.selectExpr("*", "labelled AS site_labelled", "bad AS site_bad")
    prior = F.lit(overall)
    strength = F.lit(strengths["suffix"])
    for level, member in zip(_LEVELS, _LEVELS[1:]):
        totals = _sum_label_counts(sites, level).toDF(
            level, f"{level}_labelled", f"{level}_bad"
        )
        nested = lookup_join(nested, totals, [level])
        # A member's own pages enter at its own level, so that no page counts twice.
        bad, labelled = (
            F.expr(f"{level}_{n} - {member}_{n}") for n in ("bad", "labelled")
        )
        evidence = labelled + strength
        prior = (bad + strength * prior) / evidence
        # Doubt about the parent's rate adds to the spread among its members.
        strength = strengths[member] * evidence / (strengths[member] + evidence + 1)

    total = F.col("labelled") + strength
    alpha = F.col("bad") + strength * prior
    mean = alpha / total
    floor = F.greatest(
        mean - deviations * F.sqrt(mean * (1 - mean) / (total + 1)), F.lit(0.0)
    )
    posterior = {
        "alpha": alpha,
        "beta": total - alpha,
        "bad_rate": mean,
        "bad_rate_floor": floor,
    }
    return nested.withColumns(posterior).select(
        *reversed(_LEVELS), "labelled", "bad", *posterior
    )


def _match_longest_rule(rules: Sequence[Rule], field: str) -> Column:
    dotted = F.concat(F.lit("."), "host")
    fitting = (
        F.when(
            dotted.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            getattr(rule, field),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add ``host, path, bad_rate, bad_rate_floor, rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting rule decides, and among equally long ones a block. Without a rule, a page
    is blocked if the floor of its :func:`host_reputation` is above ``max_bad_rate``. So one bad
    page does not condemn a host, while a new host in a bad domain can be blocked unseen.

    Null, empty and schemeless URLs have the empty host and path. URLs of any length are read whole,
    repeated rows get the same verdict, and no pages give no rows. Without any outcomes, only rules
    block. A floor that ties with ``max_bad_rate`` allows. Columns with one of the added names are
    replaced, and all others pass through.
    """
    located = pages.withColumns({"host": url_host(), "path": url_path()})
    rates = reputation.select("site", "bad_rate", "bad_rate_floor")
    by_record = F.when(F.col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return left_join_results(
        located, _normalize_host(F.col("host")), rates
    ).withColumns(
        {
            "rule": _match_longest_rule(rules, "name"),
            "verdict": F.coalesce(_match_longest_rule(rules, "verdict"), by_record),
        }
    )
