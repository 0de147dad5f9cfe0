"""Translate a PostgreSQL query to Spark SQL by applying the rules in `dialect`.

Spark handles all parsing and type resolution. Its parsed plan gives the source span of each
construct, and that span is replaced. When a rule needs an operand's type, the operand is wrapped
in a probe expression that always fails type checking, and the type is read from the analysis error.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from tablecontext.sources import dialect
from tablecontext.sources.base import ViewError
from tablecontext.sources.dialect import Operand
from tablecontext.sources.respelling import UNBOUNDED_NUMERIC_TYPE, rewrite_tokens

# Spark's source span for a predicate such as `LIKE` excludes its left operand.
_PREDICATES = (
    "Not",
    "EqualNullSafe",
    "IsNull",
    "IsNotNull",
    "In",
    "InSubquery",
    "between",
)
_PATTERN_MATCHES = ("Like", "ILike", "RLike")
# In Spark, `^` has lower precedence than these operators.
_ARITHMETIC = (
    "Add",
    "Subtract",
    "Multiply",
    "Divide",
    "Remainder",
    "Concat",
    "BitwiseAnd",
)
_REPORTED_TYPE_PATTERN = re.compile(
    r'"STRUCT<operand_(\d+)_(\d+): (.*?)(?: NOT NULL)?>"'
)

# PySpark logs every analysis failure as an error. Suppress the expected ones from type probes.
PySparkLogger.getLogger("SQLQueryContextLogger").addFilter(
    lambda record: not _REPORTED_TYPE_PATTERN.search(record.getMessage())
)

# A source span and its new text: (start, stop, replacement).
Edit = tuple[int, int, str]


@dataclass(frozen=True)
class PlanNode:
    """A clause or expression. `detail` holds a literal's SQL and value, or the parts of a name."""

    name: str
    start: int
    stop: int
    children: list[PlanNode]
    detail: list[str] | None
    type: str | None

    def walk(self) -> Iterator[PlanNode]:
        yield self
        for child in self.children:
            yield from child.walk()


class ParsedQuery:
    """A PostgreSQL query, with its Spark-parsable `text` and the `root` of its parsed plan."""

    def __init__(self, spark: SparkSession, text: str) -> None:
        self.spark = spark
        self.text = rewrite_tokens(text)
        self.root = _read(
            spark._jsparkSession.sessionState().sqlParser().parseQuery(self.text)
        )
        self._types: dict[tuple[int, int], str] = {}

    def run(self, *extra_edits: Edit) -> DataFrame:
        """Run the query with PostgreSQL semantics against the session's views of the tables."""
        while True:
            try:
                edits = [*self._edits(self.root), *extra_edits]
                return self.spark.sql(self._edited(0, len(self.text), edits))
            except AnalysisException as error:
                input_type = (error.getMessageParameters() or {}).get("inputType", "")
                if not (match := _REPORTED_TYPE_PATTERN.fullmatch(input_type)):
                    raise
                self._types[int(match[1]), int(match[2])] = match[3].lower()

    def _edits(self, node: PlanNode) -> list[Edit]:
        try:
            replacement = self._replacement(node)
        except _UnknownTypeError as error:
            replacement = error.probe
        if replacement is not None:
            return [(node.start, node.stop, f"({replacement})")]
        edits = [edit for child in node.children for edit in self._edits(child)]
        node_text = self.text[node.start : node.stop]
        if node.name == "SortOrder" and not re.search(
            r"(?i)\bNULLS\s+\w+\Z", node_text
        ):
            is_descending = re.search(r"(?i)\bDESC\Z", node_text)
            edits.append(
                (
                    node.stop,
                    node.stop,
                    " NULLS FIRST" if is_descending else " NULLS LAST",
                )
            )
        return edits

    def _replacement(self, node: PlanNode) -> str | None:
        if compound_sql := self._quantified(node) or self._rounded_quotient(node):
            return compound_sql
        if node.name in {
            *dialect.SUPPORTED_CLAUSES,
            *dialect.COMPATIBLE_EXPRESSIONS,
            *dialect.COMPARISON_OPERATORS,
            "SortOrder",
        }:
            return None
        if node.name == "Cast":
            return dialect.cast(self._operand(node.children[0]), node.type)
        if node.name not in dialect.TRANSLATION_RULES:
            raise ViewError(f"{node.name} is not known to mean the same in Spark")
        if node.name == "BitwiseXor" and any(
            child.name in _ARITHMETIC
            and (child.start == node.start or child.stop == node.stop)
            for child in node.children
        ):
            raise ViewError("^ needs parentheses beside other arithmetic")
        rule = dialect.TRANSLATION_RULES[node.name]
        operands = list(map(self._operand, node.children))
        try:
            inspect.signature(rule).bind(*operands)
        except TypeError:
            raise ViewError(
                f"{node.name} is not known with {len(operands)} arguments"
            ) from None
        return rule(*operands)

    def _quantified(self, node: PlanNode) -> str | None:
        """Translate an `ANY` or `ALL` array comparison, which Spark parses as a function call."""
        operator = dialect.COMPARISON_OPERATORS.get(node.name)
        negated = node.children[0] if node.name == "Not" else None
        if negated and negated.name == "EqualTo" and negated.start == node.start:
            operator, node = "<>", node.children[0]
        if not operator or (quantifier := node.children[1]).name not in (
            "any",
            "some",
            "all",
        ):
            return None
        value = self._operand(node.children[0])
        array = quantifier.children[0]
        if (
            array.name == "array"
            and array.children
            and (operator, quantifier.name) == ("=", "any")
        ):
            return f"{value} IN ({', '.join(self._operand(element).sql for element in array.children)})"
        function = "forall" if quantifier.name == "all" else "exists"
        return f"{function}({self._operand(array)}, _element -> {value} {operator} _element)"

    def _rounded_quotient(self, node: PlanNode) -> str | None:
        """Translate a numeric division or average whose scale is fixed by a `round` or a cast."""
        if node.name == "Cast" and node.type.startswith("decimal"):
            target_type = node.type
        elif node.name == "round" and [child.name for child in node.children[1:]] == [
            "Literal"
        ]:
            target_type = f"decimal(38,{node.children[1].detail[1]})"
        else:
            return None
        inner = node.children[0]
        if inner.name not in ("Divide", "avg"):
            return None
        operands = list(map(self._operand, inner.children))
        kinds = {operand.kind for operand in operands}
        if inner.name == "avg" and kinds & {"integer", "decimal"}:
            arguments = self._operand(replace(inner, name="count")).sql[len("avg") :]
            return dialect.decimal_division_expr(
                f"sum{arguments}", f"nullif(count{arguments}, 0)", target_type
            )
        if "decimal" in kinds and kinds <= {"integer", "decimal"}:
            return dialect.decimal_division_expr(
                *(operand.sql for operand in operands), target_type
            )
        return None

    def _operand(self, node: PlanNode) -> Operand:
        if node.name == "Literal":
            sql, value = node.detail
            return Operand(sql, value, lambda: node.type)
        sql = self._edited(node.start, node.stop, self._edits(node))
        unquoted_text = re.sub(
            r"'[^']*'|`[^`]*`", "", self.text[node.start : node.stop]
        )
        sql = "(" * (unquoted_text.count(")") - unquoted_text.count("(")) + sql

        def resolve_type() -> str:
            if node.type not in (None, UNBOUNDED_NUMERIC_TYPE):
                return node.type
            if (node.start, node.stop) not in self._types:
                probe_struct = (
                    f"named_struct('operand_{node.start}_{node.stop}', {sql})"
                )
                raise _UnknownTypeError(f"map_keys({probe_struct})")
            return self._types[node.start, node.stop]

        return Operand(sql, None, resolve_type)

    def _edited(self, start: int, stop: int, edits: list[Edit]) -> str:
        """Apply edits to a span of the query text, skipping nested and duplicate edits."""
        fragments = []
        for edit_start, edit_stop, replacement in sorted(
            set(edits), key=lambda edit: (edit[0], -edit[1])
        ):
            if edit_start >= start:
                fragments += [self.text[start:edit_start], replacement]
                start = edit_stop
        return "".join([*fragments, self.text[start:stop]])


class _UnknownTypeError(Exception):
    def __init__(self, probe: str) -> None:
        self.probe = probe


def _read(parsed) -> PlanNode:
    """Convert a parsed JVM plan or expression to a `PlanNode` tree."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    name = parsed.nodeName().removesuffix("$")
    detail = None
    data_type = None
    jvm_children = to_list(parsed.children())
    if name in dialect.SUPPORTED_CLAUSES:
        jvm_children = to_list(parsed.expressions()) + jvm_children
    if name == "UnresolvedWith":
        ctes = to_list(parsed.innerChildren())
        jvm_children = jvm_children + ctes
        detail = [cte.alias() for cte in ctes]
    elif name in ("Exists", "LateralSubquery", "ListQuery", "ScalarSubquery"):
        jvm_children = [parsed.plan()]
    elif name == "UnresolvedFunction":
        name = parsed.nameParts().mkString(".").lower()
    elif name == "UnresolvedRelation":
        detail = to_list(parsed.multipartIdentifier())
    elif name == "UnresolvedAttribute":
        detail = to_list(parsed.nameParts())
    elif name == "Alias":
        detail = [parsed.name()]
    elif name in ("Literal", "Cast"):
        data_type = parsed.dataType().simpleString()
        if name == "Literal":
            detail = [parsed.sql(), None if data_type == "void" else parsed.toString()]
    children = list(map(_read, jvm_children))
    origin = parsed.origin()
    offsets = origin.startIndex(), origin.stopIndex()
    start, stop = (offset.get() if offset.isDefined() else 0 for offset in offsets)
    if name in _PREDICATES + _PATTERN_MATCHES:
        start = min(start, children[0].start)
    return PlanNode(name, start, stop + 1, children, detail, data_type)
