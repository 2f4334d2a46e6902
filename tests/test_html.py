"""Text of elements carrying a class, on hand-written markup."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingscope.functions.html import class_text, class_texts
from filingscope.operators.profiles import build_company_profiles, extract_class_text


def test_class_texts_cases():
    assert class_texts('<td class="c1">Name</td><td class="c2">Alder &amp; Co</td>', "c2") == [
        "Alder & Co"]
    assert class_texts('<td class="x c2"><b>1</b> Mill<br>Rd</td><td class=c2></td>', "c2") == [
        "1 MillRd", ""]
    assert class_texts('<div class="c2">a<span class="c2">b</span></div>', "c2") == ["ab", "b"]
    assert class_texts('<td class="c22">no</td>', "c2") == []
    assert class_texts('<TD CLASS="val c2">Up &#169;</TD><td class=c2>x', "c2") == ["Up ©", "x"]
    assert class_texts("<p>no cells</p>", "c2") == []
    assert class_texts(None, "c2") is None


def test_udf_and_profiles(spark):
    page = ('<table><tr><td class=c1>Company:</td><td class=c2>Alder, Inc. </td></tr>'
            '<tr><td class=c2>2000</td></tr><tr><td class="c2">DE</td></tr>'
            '<tr><td class=c2>1 Mill Rd,<br>Town</td></tr></table>')
    pages = spark.createDataFrame(
        [(1, "u", 200, page, None), (2, "u", 404, page, None), (3, "u", 200, None, None),
         (4, "u", 200, "<p>No matching company</p>", None)],
        "cik long, url string, status int, html string, fetched_at timestamp_ntz")
    texts = pages.select("cik", class_text(F.col("html"), "c2").alias("t")).collect()
    assert texts[0]["t"] == ["Alder, Inc. ", "2000", "DE", "1 Mill Rd,Town"]
    profiles = {r["cik"]: r for r in build_company_profiles(pages).collect()}
    assert set(profiles) == {1, 4}
    assert profiles[1]["name"] == "Alder, Inc. " and profiles[1]["phone"] is None
    assert profiles[4]["name"] is None
    labels = extract_class_text(pages, "c1").collect()
    assert [(r["cik"], r["position"], r["text"]) for r in labels] == [(1, 1, "Company:")]
