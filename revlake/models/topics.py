"""Extract themes from bug reports and complaints using key phrase detection.

A typical message is one or two sentences naming a product area and a symptom, plus greetings. That is too little text
for a topic model, so themes are extracted with a deterministic, frequency-based method:

1. Merge words that frequently appear next to each other in problem reports into phrases. Recurring phrases are themes.
2. Weight each theme by its clauses' average share of the message, and by how strongly its frequency depends on the
   problem flag and the customer's plan. Greetings are short and common to all groups, so their weight is near zero.
3. Assign each problem report the themes of its highest-weighted clauses, or 'unassigned' if it has no theme.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    arrays_zip,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
)

from revlake.domain import PLANS
from revlake.functions.business import is_problem
from revlake.functions.numbers import sum_counts, percent, ratio
from revlake.functions.text import words
from revlake.operators.grouping import sum_by_keys, totals_by_dimension
from revlake.operators.joins import salted_join
from revlake.operators.sequences import running_totals
from revlake.session import materialize

UNASSIGNED = "unassigned"

_CLAUSE_END = r"[.,;:!?\r\n]+"

# A bigram is merged if it occurs more than once and covers at least this fraction of its rarer word's occurrences.
_MIN_ATTACHMENT = 0.5

# Baseline contrast, so that a theme distributed evenly across groups still has a nonzero weight.
_BASE_CONTRAST = 0.02

# Minimum clause weight, as a fraction of the highest clause weight in the same message.
_MIN_RELATIVE_WEIGHT = 0.5


def split_into_clauses(
    feedbacks: DataFrame, customers: DataFrame, language: str = "portuguese"
) -> DataFrame:
    """Split messages into clauses and add the customer's plan and status. Feedback without text yields one empty clause.

    `wording` is the clause with stop words removed, and `prominence` is its share of the message length.
    """
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="terms",
        stopWords=StopWordsRemover.loadDefaultStopWords(language),
        locale="en_US",
    )
    messages = feedbacks.select(
        "feedback_id", "customer_id", is_problem().alias("is_problem"), "message"
    )
    messages = salted_join(
        messages,
        customers.select("customer_id", "plan", "status"),
        ["customer_id"],
        spread_by="feedback_id",
    )
    clause_text = explode_outer(split("message", _CLAUSE_END))
    clauses = messages.withColumn("length", length("message")).withColumn(
        "message", clause_text
    )
    return remover.transform(
        clauses.withColumn("words", words("message", min_letters=2))
    ).select(
        *messages.drop("message").columns,
        array_join("terms", " ").alias("wording"),
        ratio(length("message"), "length").alias("prominence"),
    )


def theme_cues(clauses: DataFrame) -> DataFrame:
    """Map each problem `wording` that contains a theme to its `themes` and their maximum `weight`.

    Single-word themes are often filler, so they are included only when they have the highest weight.
    """
    known_plan = when(col("plan").isin(*PLANS), col("plan"))
    usage = materialize(
        clauses.filter(col("wording") != "")
        .groupBy("wording", concat_ws(" ", "is_problem", known_plan).alias("group"))
        .agg(
            count("*").alias("uses"),
            count_if("is_problem").alias("problems"),
            F.sum("prominence").alias("prominence"),
        )
    )
    phrases = materialize(
        _extract_phrases(
            usage.groupBy("wording").agg(F.sum("problems").alias("problems"))
        )
    )
    weights = _compute_phrase_weights(
        phrases.drop("problems").join(usage, "wording"),
        usage.groupBy("group").sum("uses").collect(),
    )
    themes = salted_join(
        phrases.filter(col("problems") > 0),
        weights,
        ["theme"],
        "inner",
        spread_by="wording",
    )
    top_theme = array(F.max(struct("weight", "theme"))["theme"])
    selected_themes = array_union(
        collect_set(when(col("theme").contains(" "), col("theme"))), top_theme
    )
    return themes.groupBy("wording").agg(
        selected_themes.alias("themes"), F.max("weight").alias("weight")
    )


def _extract_phrases(wordings: DataFrame) -> DataFrame:
    """Segment each wording into phrases by merging collocations, with one row per wording and distinct `theme`."""
    terms = split("wording", " ")
    bigrams = arrays_zip(
        array_prepend(terms, "").alias("previous"), terms.alias("word")
    )
    keyed = wordings.withColumn("key", md5("wording"))
    tokens = keyed.select("key", "problems", posexplode(bigrams).alias("place", "pair"))
    tokens = materialize(tokens.select("key", "problems", "place", "pair.*").dropna())

    word_counts = tokens.groupBy("word").agg(F.sum("problems").alias("word_uses"))
    bigram_counts = (
        tokens.groupBy("previous", "word")
        .agg(F.sum("problems").alias("together"))
        .filter(col("together") > 1)
    )
    collocations = (
        bigram_counts.join(word_counts, "word")
        .join(word_counts.toDF("previous", "previous_uses"), "previous")
        .filter(
            col("together") >= _MIN_ATTACHMENT * least("word_uses", "previous_uses")
        )
        .select("previous", "word", lit(" ").alias("joint"))
    )
    delimited_token = concat(coalesce("joint", lit("|")), "word").alias("piece")
    delimited_text = array_join(
        sort_array(collect_list(struct("place", delimited_token)))["piece"], ""
    )
    segmented = (
        salted_join(tokens, collocations, ["previous", "word"], spread_by="key")
        .groupBy("key")
        .agg(delimited_text.alias("cut"))
    )
    themes = explode(array_distinct(regexp_extract_all("cut", lit("[^|]+"), 0)))
    return keyed.join(segmented, "key").select(
        "wording", "problems", themes.alias("theme")
    )


def _compute_phrase_weights(phrase_usage: DataFrame, group_sizes: list) -> DataFrame:
    """Compute the `weight` of each recurring problem phrase. Contrast is the chance-adjusted chi-square per occurrence."""
    total_size = sum(size for _, size in group_sizes)
    dof = max(len(group_sizes) - 1, 0)
    expected_shares = (
        when(col("group") == group, size / total_size) for group, size in group_sizes
    )
    by_group = sum_by_keys(phrase_usage.drop("wording"), ["theme", "group"])
    total_uses = F.sum("uses")
    chi_square = (
        F.sum(col("uses") ** 2 / coalesce(*expected_shares, lit(1.0))) / total_uses
        - total_uses
    )
    contrast = greatest(chi_square - dof - 3 * (2 * dof) ** 0.5, lit(0)) / total_uses
    weight = (F.sum("prominence") / total_uses) ** 2 * (_BASE_CONTRAST + contrast)
    weighted = by_group.groupBy("theme").agg(
        sum_counts("problems").alias("problems"), weight.alias("weight")
    )
    return weighted.filter(col("problems") > 1).drop("problems")


def compute_theme_shares(clauses: DataFrame, theme_lookup: DataFrame) -> DataFrame:
    """Rank themes by the number of reporting customers within each plan and each customer status.

    Each customer counts once per theme, so high-volume customers cannot skew the ranking. `share_pct` sums to 100 in
    each group, and `lift` is that share divided by the theme's overall share.
    """
    weighted = salted_join(
        clauses.filter("is_problem"), theme_lookup, ["wording"], spread_by="feedback_id"
    ).fillna({"weight": 0.0})
    customer_themes = (
        weighted.withColumn(
            "weightiest", F.max("weight").over(Window.partitionBy("feedback_id"))
        )
        .filter(col("weight") >= _MIN_RELATIVE_WEIGHT * col("weightiest"))
        .withColumn("theme", explode(coalesce("themes", lit([UNASSIGNED]))))
        .groupBy("theme", "customer_id", "plan", "status")
        .agg(count_distinct("feedback_id").alias("reports"))
    )
    aggregates = count("*").alias("customers"), F.sum("reports").alias("reports")
    counts = totals_by_dimension(
        customer_themes, ["plan", "status"], *aggregates, within=["theme"]
    )
    counts = counts.withColumns(
        {"group": struct("dimension", "dimension_value"), "themes": lit(1)}
    )
    counts = running_totals(
        counts, [asc("group"), desc("customers"), asc("theme")], ["themes"]
    )

    group_totals = counts.groupBy("group").agg(
        F.sum("customers").alias("in_group"), F.min("themes_so_far").alias("first")
    )
    theme_totals = counts.groupBy("dimension", "theme").agg(
        F.sum("customers").alias("of_theme")
    )
    overall_totals = counts.groupBy("dimension").agg(
        F.sum("customers").alias("overall")
    )
    share = percent("customers", "in_group")
    return (
        counts.join(group_totals, "group")
        .join(theme_totals, ["dimension", "theme"])
        .join(broadcast(overall_totals), "dimension")
        .select(
            "dimension",
            "dimension_value",
            "theme",
            "customers",
            "reports",
            share.alias("share_pct"),
            ratio(share, percent("of_theme", "overall")).alias("lift"),
            (col("themes_so_far") - col("first") + 1).alias("position"),
        )
        .orderBy("dimension", "dimension_value", "position")
    )
