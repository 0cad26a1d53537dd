"""Auditing and improving the rules that label products."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.config import ELT, ETL, SUBSTRING_RULES, WORD_RULES, Conventions
from tillhouse.functions.logic import any_of
from tillhouse.functions.measures import line_revenue
from tillhouse.functions.text import classify, normalize_text
from tillhouse.operators.columns import stack, with_columns_evaluated_once
from tillhouse.operators.joins import lookup
from tillhouse.operators.screening import merchandise_conditions
from tillhouse.scratch import materialize

RULE_SETS = {"etl": ETL, "elt": ELT}

# Match whole words of at least three letters; shorter words cause too many false positives.
_TERM_PATTERN = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?!\p{N})"


def rule_disagreements(sales: DataFrame) -> DataFrame:
    """Return product types that the word and substring rules label differently, or that neither matches."""
    product_type = F.col("product_type")
    labels = {
        "pattern_label": classify(product_type, WORD_RULES),
        "keyword_label": classify(product_type, SUBSTRING_RULES),
    }
    return (
        with_columns_evaluated_once(_aggregate_sales(sales, "product_type"), labels)
        .filter(F.isnull("pattern_label") | ~F.equal_null(*labels))
        .select("product_type", *labels, "n_rows", "revenue")
    )


def suggest_terms(
    sales: DataFrame,
    rule_sets: Mapping[str, Conventions] = RULE_SETS,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Suggest words and bigrams to add to each rule set to cover unlabelled sales.

    An unlabelled product's label is inferred from its category if all rule sets agree on one label
    for a majority of that category's sales. `confidence` is the share of sales containing a term whose
    assigned or inferred label is the suggested one, and must be at least `min_confidence`. Merchandise
    is ignored. Categories without a majority label, such as soups and gift cards, intentionally stay
    unlabelled.

    `add_to` names the `LabelRule` field for the term. `n_rows` and `revenue` measure the sales it would
    newly label, and `n_conflicting_rows` counts matching sales that currently have a different label.
    When several terms cover the same products, only the most specific is kept: bigrams take precedence
    over words, then longer terms over shorter ones. Results are sorted by `n_rows` descending.
    """
    product_type = F.col("product_type")
    n_rows = F.col("n_rows")
    labels = {
        name: classify(product_type, conventions.label_rules)
        for name, conventions in rule_sets.items()
    }
    products = _aggregate_sales(
        sales.filter(product_type != ""), "product_category", "product_type"
    )
    products = materialize(
        products.withColumns(
            {"section": normalize_text(F.col("product_category")), **labels}
        ),
        "products",
    )

    rule_set_columns = {
        name: {
            "label": F.col(name),
            "denied": any_of(merchandise_conditions(products, conventions).values()),
        }
        for name, conventions in rule_sets.items()
    }
    is_unlabelled = F.isnull("label")
    term_stats = (
        lookup(
            products,
            _majority_category_labels(products, list(rule_sets)),
            ["section"],
            weight="n_products",
            how="left",
        )
        .select("*", stack("rule_set", rule_set_columns))
        .filter(~F.col("denied"))
        .withColumn("term", F.explode(_candidate_terms(product_type)))
        .groupBy(
            "rule_set",
            "term",
            F.coalesce("label", "section_label").alias("suggested_label"),
        )
        .agg(
            F.sum(F.when(~is_unlabelled | F.isnotnull("section"), n_rows)).alias(
                "n_votes"
            ),
            F.sum(F.when(is_unlabelled, 0).otherwise(n_rows)).alias("n_labelled"),
            F.sum(F.when(is_unlabelled, n_rows)).alias("n_missed"),
            F.sum(F.when(is_unlabelled, F.col("revenue"))).alias("missed_revenue"),
            F.bit_xor(
                F.when(is_unlabelled, F.xxhash64("product_category", product_type))
            ).alias("missed_products"),
            F.max(F.when(is_unlabelled, F.struct(n_rows, product_type)))[
                "product_type"
            ].alias("example_product_type"),
        )
    )

    def agg_over_term(column: str, agg_func: Callable[[str], Column] = F.sum) -> Column:
        return agg_func(column).over(Window.partitionBy("rule_set", "term"))

    suggestions = term_stats.select(
        "rule_set",
        "term",
        F.when(F.col("term").contains(" "), "terms").otherwise("words").alias("add_to"),
        "suggested_label",
        F.try_divide("n_votes", agg_over_term("n_votes")).alias("confidence"),
        agg_over_term("n_missed").alias("n_rows"),
        agg_over_term("missed_revenue").alias("revenue"),
        (agg_over_term("n_labelled") - F.col("n_labelled")).alias("n_conflicting_rows"),
        "example_product_type",
        agg_over_term("missed_products", F.bit_xor).alias("recovered"),
    )
    specificity_window = Window.partitionBy(
        "rule_set", "suggested_label", "recovered"
    ).orderBy(F.col("add_to") == "words", -F.length("term"), "term")
    return (
        suggestions.dropna(subset=["suggested_label", "example_product_type"])
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("place", F.row_number().over(specificity_window))
        .filter(F.col("place") == 1)
        .drop("recovered", "place")
        .orderBy(n_rows.desc(), "rule_set", "term")
    )


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate row count and revenue by `keys`, so rules run once per distinct text instead of once per sale."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum(line_revenue()).alias("revenue")
    )


def _majority_category_labels(
    products: DataFrame, label_columns: list[str]
) -> DataFrame:
    consensus_label = F.when(
        F.size(F.array_distinct(F.array(*label_columns))) == 1, F.col(label_columns[0])
    )
    label_counts = products.groupBy("section", consensus_label.alias("label")).agg(
        F.sum("n_rows").alias("n"), F.count("*").alias("n_products")
    )
    majority = F.when(2 * F.max("n") > F.sum("n"), F.max_by("label", "n"))
    return label_counts.groupBy("section").agg(
        majority.alias("section_label"), F.sum("n_products").alias("n_products")
    )


def _candidate_terms(text: Column) -> Column:
    words = F.regexp_extract_all(normalize_text(text), F.lit(_TERM_PATTERN), 0)
    bigrams = F.regexp_extract_all(
        normalize_text(text), F.lit(f"(?=({_TERM_PATTERN} {_TERM_PATTERN}))"), 1
    )
    return F.array_union(words, bigrams)
