"""Laid-out text of small made-up pages."""

import pytest

from quarry.llm.html_text import page_texts, render

PAGES = [
    ("<p>one<p>two <b>bold</b>er", "one\n\ntwo bolder"),
    ("a<br>b<div>c</div>d", "a\nb\nc\nd"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>", "- a\n- b\n  1. x\n  2. y"),
    ("<table><tr><th>Name<th>Age<tr><td>Jo<td>7</table>", "Name | Age\nJo   | 7"),
    ("<head><title>t</title></head><script>var t='</p>'</script><style>p{}</style><!-- c -->x", "x"),
    ("<head><title>T</title><p>Hello<p>you", "Hello\n\nyou"), ("<html><head>\n<meta charset=utf-8>\nHello <b>you", "Hello you"),
    ("<head><noscript><img alt=no></noscript><template><p>no</template><link><h1>yes", "yes"),
    ("<table><colgroup><col><tr><td>A</table>", "A"), ("<table><caption>c<tr><td>A<td>B</table>", "c\nA | B"),
    ("<table><form><tr><td>A<td>B</form><b><tr><td>C</b></table>", "A | B\nC"), ("x<div><tr><td>A<td>B</div>y", "x\nA | B\ny"),
    ("<table><tbody><tr>own<td>A</table>", "own\nA"), ("<table><tr><td>A<table><tr><td>B<td>C</table></table>", "A B | C"),
    ("<p>if <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
     "<annotation>no</annotation></semantics></math> then", "if x=1 2 then"),
    ("a<svg><title>no</title><defs><text>no</text></defs><path d='M0'/><text>North</text><text>South</text></svg>b<desc>c</desc>",
     "a\nNorth\nSouth\nbc"),
    ("<p hidden>no</p><div style='DISPLAY : none'>no<p>no</div>yes", "yes"),
    ("<pre>a  b\n c</pre>", "a  b\n c"),
    ("&amp;&eacute;&#33; &lt;b&gt;", "&é! <b>"),
    ("  \n ", ""), ("</p></table></li>x<td>y", "x\ny"), ("<" * 50, "<" * 50), ("a\x00b", "a b"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_layout(html, text):
    assert render(html) == text


def test_pages(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "<b>" * 20_000 + "deep", "x"), (3, "<div>" * 3000 + "deep", "x"), (None, "<p>a", "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [tuple(r) for r in page_texts(df).collect()] == [(1, ""), (2, ""), (3, "deep"), (3, "deep"), (None, "a")]
    assert page_texts(df.limit(0)).collect() == []
