"""Mix sources to target weights with pivotal dependent rounding, using only built-in SQL.

A source with a sampling rate of 1.4 contributes every document once, and a second time with
probability 0.4. Independent Bernoulli sampling would miss the target by a random margin. The
pivotal method (Deville and Tillé, 1998) instead pairs undecided documents and transfers probability
between them, randomly and without bias, until one is decided. Transfers are weighted by size, so
the expected word count is preserved and only one residual document per source is left to round.

The residual document tends to be large. A source's few large documents are therefore sampled
first, and the inclusion probabilities of its small documents are adjusted to offset the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier, number_array
from tablecontext.llm.steps import join_as_struct, unique_column_name, working_tables
from tablecontext.llm.words import words_sql
from tablecontext.operators.frames import broadcast_if_small, union_all
from tablecontext.operators.ordering import ORDINAL, number_rows, number_within_groups
from tablecontext.scratch import materialize

MAX_EPOCHS = 3
FAN_IN = 128
# A document is large if its word count exceeds this fraction of its source's target.
LARGE_DOC_SHARE = 0.03

# Probabilities are integer multiples of 1 / _RATE_SCALE, so transfers have no rounding error.
_RATE_SCALE = 1 << 30
# Ids may be null or duplicated, so the key also includes a hash of the text.
_DOCUMENT_KEY = {"doc_id": "doc_id", "source": "source", "text_hash": "xxhash64(text)"}


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = number_rows(docs.select("source").distinct(), ["source"]).rows
    weight_expr = f"{number_array(weight_cycle, 'double')}[int(({ORDINAL} - 1) % {len(weight_cycle)})]"
    return sources.selectExpr("source", f"{weight_expr} AS weight")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the copies per document that make each source's word count follow its `weight`.

    The total target is `budget` times the corpus word count. Each source is capped at `max_epochs`
    times its own word count, and the excess is redistributed to the others by weight. Returns one
    row per input row with `doc_id`, `source`, `text_hash`, `size`, `source_size`, the source's
    `target`, `copies`, and the sampled word count `taken`. A source misses its target by at most
    half its largest document, and by at most half of `LARGE_DOC_SHARE` if it has enough small
    documents. Single-document sources cannot approximate their targets individually, so they are
    pooled and meet them jointly. The plan is deterministic for a given input and seed.

    Null is a valid source and a valid id. Sources without a weight and null or blank texts get no
    copies. Rows with the same id, source and text count as separate documents, so duplicates do
    not stop a source from meeting its target. Texts of any length are counted in full, extra
    columns are ignored, and empty input returns an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    with working_tables(docs.sparkSession) as keep_result:
        size_expr = f"bigint(size({words_sql('text')})) AS size"
        key_exprs = (f"{expr} AS {name}" for name, expr in _DOCUMENT_KEY.items())
        doc_sizes = materialize(docs.selectExpr(*key_exprs, size_expr))
        targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
        (max_pool_size,) = targets.selectExpr(
            "greatest(max(documents), count_if(documents = 1))"
        ).first()
        ranked = _add_duplicate_rank(doc_sizes)
        rated_docs, target_col = join_as_struct(ranked, targets, {"source": "source"})
        rated_docs = rated_docs.select(
            *ranked.columns, *(f"{target_col}.{name}" for name in targets.columns[1:])
        )
        rounded_up = _select_rounded_up_rows(rated_docs, max_pool_size, seed, fan_in)
        joined, match_col = join_as_struct(
            rated_docs, rounded_up, {name: name for name in rounded_up.columns}
        )
        copies_expr = f"int(IF(size = 0, 0, rate div {_RATE_SCALE} + int({match_col} IS NOT NULL))) AS copies"
        plan = joined.selectExpr(
            *doc_sizes.columns, "source_size", "target", copies_expr
        )
        return keep_result(plan.selectExpr("*", "size * copies AS taken"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as specified by a `plan_mix` plan, preserving all columns.

    If only some rows with the same id, source and text get an extra copy, they are selected by a
    hash of their other columns.
    """
    copy_counts = plan.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("min(copies) AS least"),
        F.expr("sum(copies) - count(*) * min(copies) AS further"),
    )
    copy_counts = materialize(copy_counts)
    joined, counts_col = join_as_struct(docs, copy_counts, _DOCUMENT_KEY)
    copy_col = unique_column_name(joined, "copy")
    repeat_expr = F.expr(f"explode(array_repeat(0, {counts_col}.least))")
    mixed = joined.withColumn(copy_col, repeat_expr).drop(counts_col, copy_col)
    extra_copies = copy_counts.filter("further > 0")
    if extra_copies.isEmpty():
        return mixed
    ranked = _rank_duplicates(*join_as_struct(docs, extra_copies, _DOCUMENT_KEY))
    return mixed.union(ranked.filter("place <= facts.further").select("original.*"))


def _add_duplicate_rank(doc_sizes: DataFrame) -> DataFrame:
    """Add `place`, each row's 1-based rank within its `_DOCUMENT_KEY`. Only duplicates are sorted."""
    duplicate_keys = materialize(
        doc_sizes.groupBy(*_DOCUMENT_KEY).count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return doc_sizes.selectExpr("*", "1L AS place")
    joined, match_col = join_as_struct(
        doc_sizes, duplicate_keys, {name: name for name in _DOCUMENT_KEY}
    )
    unique_rows = joined.filter(f"{match_col} IS NULL").selectExpr(
        *doc_sizes.columns, "1L AS place"
    )
    return materialize(
        unique_rows.union(
            _rank_duplicates(joined, match_col).select("original.*", "place")
        )
    )


def _rank_duplicates(joined: DataFrame, match_col: str) -> DataFrame:
    """Rank the rows matched by `join_as_struct` within each group of duplicates.

    The result holds the `original` row, the matched struct as `facts`, and the rank as `place`.
    A materialised row id breaks ties between identical rows, so a group can span multiple tasks.
    """
    original = F.struct(*map(identifier, joined.drop(match_col).columns)).alias(
        "original"
    )
    matched = joined.filter(f"{match_col} IS NOT NULL").select(
        F.col(match_col).alias("facts"), original
    )
    sort_keys = {
        "hash": F.xxhash64(F.to_json("original")),
        "serial": F.monotonically_increasing_id(),
    }
    return number_within_groups(
        materialize(matched.withColumns(sort_keys)), ["facts"], [*sort_keys], "place"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` and `rate` (expected copies per document times `_RATE_SCALE`)."""
    sizes_and_weights = doc_sizes.selectExpr("source", "size").unionByName(
        weights.selectExpr("source", "double(weight) AS weight"),
        allowMissingColumns=True,
    )
    sources = materialize(
        sizes_and_weights.groupBy("source").agg(
            F.expr("count(size) AS documents"),
            F.expr("coalesce(sum(size), 0) AS source_size"),
            F.expr("greatest(max(weight), 0) AS weight"),
        )
    )
    cap = F.col("source_size") * max_epochs
    words_per_weight = _solve_words_per_weight(sources, cap, budget)
    targets = sources.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, cap)
    ).drop("weight")
    rate_expr = f"bigint(round(coalesce(try_divide(target, source_size), 0) * {_RATE_SCALE})) AS rate"
    return broadcast_if_small(targets.selectExpr("*", rate_expr))


def _solve_words_per_weight(sources: DataFrame, cap, budget: float) -> float:
    """Find the words per unit weight by water-filling, redistributing the excess of capped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                estimate := (budget * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = estimate


def _select_rounded_up_rows(
    rated_docs: DataFrame, max_pool_size: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the `_DOCUMENT_KEY` and `place` of rows whose fractional copy count is rounded up."""
    candidates = rated_docs.filter(f"size > 0 AND rate % {_RATE_SCALE} > 0").selectExpr(
        "IF(documents = 1, array(), array(source)) AS pool",
        f"IF(documents = 1, {max_pool_size}, documents) AS rivals",
        f"struct({', '.join(_DOCUMENT_KEY)}, place) AS document",
        f"size > target * {LARGE_DOC_SHARE} AS is_large",
        f"size * {_RATE_SCALE} AS room",
        f"size * (rate % {_RATE_SCALE}) AS mass",
    )
    large_docs = candidates.filter("is_large")
    small_docs = candidates.filter("NOT is_large")
    selected_large, residuals = _run_pivotal_sampling(
        large_docs, max_pool_size, seed, fan_in
    )
    decisions = broadcast_if_small(_resolve_residuals(residuals, small_docs))
    adjusted = small_docs.join(decisions.select("pool", "chance"), "pool").withColumn(
        "mass", F.expr("least(bigint(room * chance), room)")
    )
    selected_small, residuals = _run_pivotal_sampling(
        adjusted, max_pool_size, seed, fan_in
    )
    selected_residuals = residuals.filter("mass >= room div 2")
    selected_dfs = [
        selected_large,
        decisions.filter("is_taken"),
        selected_small,
        selected_residuals,
    ]
    return union_all(df.select("document.*") for df in selected_dfs)


def _run_pivotal_sampling(
    candidates: DataFrame, max_pool_size: int, seed: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `document` selected for an extra copy, and the undecided residual of each `pool`.

    A pool's documents are hash-partitioned across the leaves of a reduction tree. Each node has
    about `fan_in` members, decides all but one, and passes that one to its parent. This bounds
    the group size that any task has to process.
    """
    hash_expr = f"xxhash64({seed}L, document)"
    leaf_expr = f"pmod({hash_expr}, ceil(rivals / {fan_in})) AS node"
    member_expr = f"struct({hash_expr} AS draw, document, room, mass) AS member"
    candidates = candidates.selectExpr("pool", leaf_expr, member_expr)
    selected_dfs = []
    while not selected_dfs or fan_in ** len(selected_dfs) < max_pool_size:
        sorted_members = F.sort_array(F.collect_list("member")).alias("members")
        nodes = candidates.groupBy("pool", "node").agg(sorted_members)
        nodes = materialize(
            nodes.selectExpr("pool", "node", f"{_pivotal_sampling_sql()} AS contest")
        )
        selected_dfs.append(nodes.selectExpr("explode(contest.won) AS document"))
        candidates = nodes.selectExpr(
            "pool", f"node div {fan_in} AS node", "contest.held AS member"
        )
    return union_all(selected_dfs), candidates.select("pool", "member.*")


def _resolve_residuals(residuals: DataFrame, small_docs: DataFrame) -> DataFrame:
    """Round each pool's residual large `document` and adjust the probability of its small ones.

    `is_taken` holds the decision and `chance` the adjusted inclusion probability. The residual is
    rounded in the direction the small documents can better offset, or to nearest on a tie.
    """
    sum_exprs = [
        F.expr(f"sum(CAST({name} AS decimal(38))) AS small_{name}")
        for name in ("room", "mass")
    ]
    joined = residuals.join(
        small_docs.groupBy("pool").agg(*sum_exprs), "pool", "full"
    ).fillna(0)
    mass_if_skipped = "(small_mass + mass)"
    mass_if_taken = "(small_mass + mass - room)"
    shortfall = f"greatest({mass_if_skipped} - small_room, 0)"
    excess = f"greatest(-{mass_if_taken}, 0)"
    should_round_up = (
        f"IF({excess} = {shortfall}, mass >= room div 2, {excess} < {shortfall})"
    )
    is_taken = f"room > 0 AND {should_round_up}"
    probability = f"greatest(try_divide(double(IF(is_taken, {mass_if_taken}, {mass_if_skipped})), small_room), 0)"
    decisions = joined.selectExpr("*", f"{is_taken} AS is_taken")
    return decisions.selectExpr(
        "pool", "document", "is_taken", f"{probability} AS chance"
    )


def _pivotal_sampling_sql() -> str:
    """Build a SQL aggregate that runs pivotal sampling over the `members` array.

    Each member is paired with the current undecided one, `held`, and selected documents are
    appended to `won`. A member's `mass` ranges from 0 (not selected) to its `room` (selected).
    The held member receives either its maximum or minimum feasible share of the combined mass,
    with probabilities that preserve its expected value.
    """

    def bind_variable(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    def build_state(
        pending: str, pending_mass: str, decided: str, decided_mass: str
    ) -> str:
        return f"""struct(
            struct({pending}.draw AS draw, {pending}.document AS document, {pending}.room AS room,
                   {pending_mass} AS mass) AS held,
            IF({decided_mass} > 0, array_append(s.won, {decided}.document), s.won) AS won)"""

    total_mass = "(s.held.mass + rival.mass)"
    max_mass = f"least({total_mass}, s.held.room)"
    min_mass = f"greatest({total_mass} - rival.room, 0)"
    uniform = f"pmod(xxhash64(s.held.draw, rival.draw), {_RATE_SCALE}) / {_RATE_SCALE}"
    new_mass = f"IF({uniform} * ({max_mass} - {min_mass}) < s.held.mass - {min_mass}, {max_mass}, {min_mass})"
    next_state = f"""IF(own = 0 OR own = s.held.room,
                     {build_state("rival", f"{total_mass} - own", "s.held", "own")},
                     {build_state("s.held", "own", "rival", f"{total_mass} - own")})"""
    initial_state = "struct(members[0] AS held, slice(members.document, 1, 0) AS won)"
    remaining_members = "slice(members, 2, size(members))"
    return f"aggregate({remaining_members}, {initial_state}, (s, rival) -> {bind_variable('own', new_mass, next_state)})"
