"""Reading cards and the Next link out of rendered listing pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfscan.functions.markup import parse_listing_page, read_listing_page

# Made-up page for the test: a decoy card in a script, a card whose classes come in
# another order, a banner missing a class, a card without a price element, and a Next
# link disabled only on its parent.
PAGE = """<!DOCTYPE html><html><body>
<script>var t = '<div class="col-md-4 col-xs-12 producto ng-scope">';</script>
<div class="col-md-4 col-xs-12 producto ng-scope">
  <img src="a.png"><div class="nombre-producto ng-binding"> Té  &amp; <b>Limón</b> </div>
  <div class="precio ng-binding">$&nbsp;1.200,50<br>$ 1.500</div>
  <div class="precio ng-binding">$ 9</div>
</div>
<div class="ng-scope oferta producto col-xs-12 col-md-4">
  <div class="nombre-producto ng-binding">Arroz</div><div class="precio ng-binding"></div>
</div>
<div class="col-md-4 producto"><div class="nombre-producto ng-binding">Not a card</div></div>
<div class="col-md-4 col-xs-12 producto ng-scope">
  <div class="nombre-producto ng-binding">Sal</div><div class="precio-lista ng-binding">$ 5</div>
</div>
<ul><li class="disabled"><a aria-label="Next" class="page-link">»</a></li></ul>
</body></html>"""


def test_page_cards_and_next_link():
    cards, next_class = read_listing_page(PAGE)
    assert cards == [("Té & Limón", "$ 1.200,50\n$ 1.500"), ("Arroz", ""), ("Sal", None)]
    assert next_class == "page-link"


def test_upper_case_markup_and_card_with_name_classes():
    page = ('<DIV CLASS="col-md-4 col-xs-12 producto ng-scope nombre-producto ng-binding precio">x'
            '<B Class="nombre-producto ng-binding">Sal</B><I CLASS="precio ng-binding">$ 5</I></DIV>'
            '<A ARIA-LABEL="Next" CLASS="on">»</A>')
    assert read_listing_page(page) == ([("Sal", "$ 5")], "on")


def test_missing_next_and_empty_class():
    assert read_listing_page("<div>no cards</div>") == ([], None)
    assert read_listing_page('<a aria-label="Next">»</a>')[1] == ""
    assert read_listing_page('<a aria-label="next" class="x">»</a>')[1] is None
    assert read_listing_page(None) == ([], None)


def test_extra_tokens_double_spaces_and_missing_name():
    page = ('<section class="x  ng-scope producto destacado col-xs-12  col-md-4">'
            '<p class="precio ng-binding">$ 3</p></section>')
    assert read_listing_page(page)[0] == [(None, "$ 3")]


def test_hidden_text_and_blocks():
    page = ('<div class="col-md-4 col-xs-12 producto ng-scope"><div class="nombre-producto ng-binding">'
            'A<script>var b = "<i>x</i>";</script><p>B</p>C &lt;D&gt;</div></div>')
    assert read_listing_page(page)[0] == [("A\nB\nC <D>", None)]


def test_unclosed_and_stray_tags():
    page = ('<div class="col-md-4 col-xs-12 producto ng-scope"><span class="precio ng-binding">$ 7'
            '</b></div><div class="col-md-4 col-xs-12 producto ng-scope">'
            '<div class="nombre-producto ng-binding">Z')
    assert read_listing_page(page)[0] == [(None, "$ 7"), ("Z", None)]


def test_udf_matches_helper(spark):
    df = spark.createDataFrame([(PAGE,), ("<p>nothing</p>",), (None,)], "html string")
    rows = df.select(parse_listing_page(F.col("html")).alias("p")).collect()
    assert [(c.name, c.price_text) for c in rows[0].p.cards] == read_listing_page(PAGE)[0]
    assert rows[0].p.next_class == "page-link"
    assert rows[1].p.cards == [] and rows[1].p.next_class is None


def test_only_breaks_and_blocks_break_lines():
    card = ('<div class="col-md-4 col-xs-12 producto ng-scope"><span class="nombre-producto ng-binding">Leche\n   entera&#10;'
            '\tfresca<br>1 l<div>x</div></span><b class="precio ng-binding">$ 10\n20</b></div>')
    assert read_listing_page(card)[0] == [("Leche entera fresca\n1 l\nx", "$ 10 20")]
