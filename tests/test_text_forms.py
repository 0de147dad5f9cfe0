"""Simple array literals use a fast path that skips tokenization and gives the same result."""

import pytest

from tablecontext.operators.frames import create_local_df
from tablecontext.sources import text_forms

# All array literals are synthetic, and some are deliberately malformed.
SIMPLE_ARRAY_CASES = {
    "integer": {
        "{{1,-250},{0,999999999}}": "[[1,-250],[0,999999999]]",
        "[0:0][1:1]={{7}}": "[[7]]",
        "{{{{{{1}}}}}}": "[[[[[[1]]]]]]",
        "{{{{{{{1}}}}}}}": None,
        "{{1,2},{3}}": None,
        "{{1},2}": None,
        "{{1},{2}": None,
    },
    "text": {
        '{{{a,"b, c"}},{{NULL,"NULL"}}}': '[[["a","b, c"]],[[null,"NULL"]]]',
        '{{null,nulls,"",é😀$1}}': '[[null,"nulls","","é😀$1"]]',
        '{{a"b"}}': None,
    },
}
ARRAY_EDGE_CASES = {
    "integer": {
        "{{007,-0,+1,NULL}}": "[[7,0,1,null]]",
        "{{9999999999}}": None,
        "{{1-2}}": None,
    },
    "text": {
        r'{{"{a}","\"\\"}}': r'[["{a}","\"\\"]]',
        '{{"\tnull\t"}}': r'[["\tnull\t"]]',
    },
}


def convert_array_literals(spark, literals, element_type):
    parse_expr = text_forms.parse_array_expr("text", element_type, "csv")
    df = create_local_df(spark, zip(literals), "text string")
    return dict(df.selectExpr("text", f"{parse_expr}.nested").collect())


@pytest.mark.parametrize("kind", SIMPLE_ARRAY_CASES)
def test_simple_arrays_skip_tokenization(spark, monkeypatch, kind):
    expected = SIMPLE_ARRAY_CASES[kind] | ARRAY_EDGE_CASES[kind]
    assert convert_array_literals(spark, expected, kind) == expected
    with monkeypatch.context() as patch:
        patch.setattr(
            text_forms, "_respelled_at_once", lambda kind, otherwise: otherwise
        )
        assert convert_array_literals(spark, expected, kind) == expected
    monkeypatch.setattr(text_forms, "_respelled_by_token", lambda *_: "'by token'")
    assert (
        convert_array_literals(spark, SIMPLE_ARRAY_CASES[kind], kind)
        == SIMPLE_ARRAY_CASES[kind]
    )
