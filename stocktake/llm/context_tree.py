"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) as Spark aggregations and joins.

Each byte is decomposed into eight binary decisions, most significant bit first. Each `decision` is
identified by the preceding bits and has its own context tree over the last 0, 1, 2, ... bytes. A
node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of
its children's weighted probabilities. The root is therefore a mixture over all prunings of the
tree, and the next bit's probability is a mixture of the estimates along its context path.

An n-gram is packed into an integer `gram`: the lowest byte is the prediction target and the higher
bytes are its context.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stocktake.workspace import Scratch

MAX_DEPTH = 6


def _log_gamma_sql(value: str) -> str:
    """Build SQL for log-gamma, which Spark lacks, using Stirling's series at `value` + 8."""
    shifted = f"({value} + 8)"
    series = f"1 / (12 * {shifted}) - 1 / (360 * pow({shifted}, 3))"
    series += f" + 1 / (1260 * pow({shifted}, 5)) - 1 / (1680 * pow({shifted}, 7))"
    rising_factorial = " * ".join(f"({value} + {step})" for step in range(8))
    stirling = (
        f"({shifted} - 0.5D) * ln({shifted}) - {shifted} + {math.log(2 * math.pi) / 2}D"
    )
    return f"({stirling} + {series} - ln({rising_factorial}))"


# Natural log probability of a node's bits under the Krichevsky-Trofimov estimator.
_LOG_KT_ESTIMATE_SQL = (
    f"{_log_gamma_sql('zeros + 0.5D')} + {_log_gamma_sql('ones + 0.5D')}"
    f" - {_log_gamma_sql('zeros + ones + 1D')} - ln(pi())"
)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows. `decision` is a 1 followed by the byte's higher bits."""
    return ngrams.selectExpr(
        "gram", "count", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "gram",
        "count",
        "shiftright(gram, 8) AS context",
        "int(shiftright(gram & 255 | 256, place + 1)) AS decision",
        "getbit(gram, place) AS bit",
    )


def _truncate_context_sql(depth: int) -> str:
    return f"context & {(1 << 8 * depth) - 1}L"


def _aggregate_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Aggregate children into nodes at `depth`. `stop` is the posterior probability of a leaf."""
    nodes = children.groupBy(
        expr(_truncate_context_sql(depth)).alias("context"), "decision"
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    return nodes.withColumn("own", expr(_LOG_KT_ESTIMATE_SQL)).selectExpr(
        "context",
        "decision",
        "zeros",
        "ones",
        "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS log_weighted",
        "1 / (1 + exp(split - own)) AS stop",
    )


def _update_mixture(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to the running mixture, using its share of the remaining weight."""
    return nodes.selectExpr(
        "context",
        "decision",
        "p_zero + rest * stop * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
        "p_one + rest * stop * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "rest * (1 - stop) AS rest",
    )


def compute_ngram_probabilities(
    ngrams: DataFrame, depth: int, scratch: Scratch
) -> DataFrame:
    """Add `log10_p` to distinct (gram, count) rows.

    `log10_p` is the log probability of the last byte given the preceding `depth` bytes. The model
    is trained only on the counts, so an n-gram with count 0 is scored without affecting it. A node
    has at most 256 children, which bounds the rows per grouping and join key for any corpus.
    """
    decisions = _explode_bit_decisions(ngrams)
    leaves = decisions.groupBy("context", "decision").agg(
        expr("sum(count * (1 - bit)) AS zeros"), expr("sum(count * bit) AS ones")
    )
    leaves = leaves.selectExpr(
        "*", f"{_LOG_KT_ESTIMATE_SQL} AS log_weighted", "1D AS stop"
    )
    levels = {depth: scratch.save(leaves)}
    for level in reversed(range(depth)):
        levels[level] = scratch.save(_aggregate_parent_nodes(levels[level + 1], level))

    mixture = _update_mixture(
        levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS rest")
    )
    for level in range(depth):
        children = levels[level + 1].withColumn(
            "parent", expr(_truncate_context_sql(level))
        )
        parent_mixture = mixture.withColumnRenamed("context", "parent")
        mixture = _update_mixture(children.join(parent_mixture, ["parent", "decision"]))
    return (
        decisions.join(mixture, ["context", "decision"])
        .groupBy("gram", "count")
        .agg(expr("sum(log10(if(bit = 1, p_one, p_zero))) AS log10_p"))
    )
