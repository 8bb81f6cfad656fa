"""Token counts, language ID, pseudonyms, chat format and URL templates."""

import os
import random

import pytest
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from sqlcompare import duckdb_rows

from snapshift.llm import chat_format, language_id, page_labels, pseudonyms, token_counts, url_templates

BITS = ["a", "don't", " ", "  ", "\n", "\t", "é", ".", ",", "'s", "<|endoftext|>", "|", "<", "12", "\x1c", " ", "😀", "日本", "-", "\r\n"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_tokenizer_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(15))) for _ in range(4000)]
    with open(path, "rb") as file:
        counts = token_counts.token_counter(name, file.read())(texts)
    assert counts == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_cache_is_filled_once(spark, odd_documents, no_documents, tmp_path, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), str(tmp_path / "cache")
    first = sorted(token_counts.count_tokens(odd_documents, path, cache).collect(), key=str)
    held = spark.read.parquet(cache).count()
    assert sorted(token_counts.count_tokens(odd_documents, path, cache).collect(), key=str) == first
    assert spark.read.parquet(cache).count() == held == odd_documents.select("text").fillna("").distinct().count()
    assert {r["n_tokens"] for r in first if r["doc_id"] in (3, 4)} == {0} and len(first) == 8
    assert token_counts.count_tokens(no_documents, path, cache).count() == 0


def test_languages_of_held_out_documents(spark):
    rows = language_id.identify_documents(spark, data_dir("sf0.01")).where("held_out").select("doc_id", "lang_pred")
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    judged = rows.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert judged[0] >= 0.97 and judged[1] > 100


def test_language_of_odd_rows(odd_documents, no_documents):
    model = language_id.fit(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    rows = language_id.identify(odd_documents, model).collect()
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {3, 4, 5}
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 8
    kept = language_id.keep_identified(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 5
    assert language_id.keep_identified(no_documents).count() == 0


@given(st.integers(1, 10**20), st.data())
def test_permutation_comes_back(size, data):
    value = data.draw(st.integers(0, size - 1))
    changed = pseudonyms.permute(value, size, b"key", "t")
    assert 0 <= changed < size and pseudonyms.permute(changed, size, b"key", "t", back=True) == value


# made-up personal values
@pytest.mark.parametrize("kind,value", [
    ("email", "jo.doe42@mail3.example.com"), ("ip", "10.2.33.4"), ("date", "2020-02-29"), ("date", "3.4.2019"),
    ("card", "4041 8949 7460 8795"), ("iban", "DE89 3704 0044 0532 0130 00"), ("phone", "+1 (555) 123-4567"), ("ssn", "123-45-6789"),
])
def test_pseudonyms_keep_their_format(kind, value):
    changed = pseudonyms.pseudonym(kind, value, b"key")
    assert changed != value and pseudonyms.replace_personal(f"x {value}, y", b"key") == (f"x {changed}, y", [kind])
    back = pseudonyms.pseudonym(kind, changed, b"key", back=True)
    assert back == value or value == "3.4.2019" and back == "03.04.2019"


# made-up personal values
VALUES = [
    ("email", "jo.doe42@mail3.example.com"), ("ip", "190.137.223.204"), ("date", "2020-02-29"), ("date", "03.04.2019"), ("date", "03/04/2019"),
    ("card", "4041894974608795"), ("card", "4041 8949 7460 8795"), ("card", "3782-822463-10005"), ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "BE68 5390 0754 7034"), ("phone", "+1 (826) 555-4081"), ("phone", "+33 1 23 45 67 89"), ("phone", "555-123-4567"), ("ssn", "123-45-6789"),
]


@pytest.mark.parametrize("kind,value", VALUES)
def test_adjacent_values_are_all_replaced(kind, value):
    for other, text in VALUES:
        wanted = f"x {pseudonyms.pseudonym(kind, value, b'key')} {pseudonyms.pseudonym(other, text, b'key')} y"
        assert pseudonyms.replace_personal(f"x {value} {text} y", b"key") == (wanted, [kind, other])


def test_rows_of_numbers_stay():
    text = " ".join(str(n * n % 90 + 10) for n in range(400))
    assert pseudonyms.replace_personal(text, b"key") == (text, [])


def test_clean_and_odd_texts_stay(odd_documents, no_documents):
    for text in ("4041894974608796 is no card", "version 1.2.3, 300.1.1.1, 2020-02-30", "no value at all"):
        assert pseudonyms.replace_personal(text, b"key") == (text, [])
    rows = pseudonyms.pseudonymise(odd_documents, "key").drop("personal")
    assert sorted(rows.collect(), key=str) == sorted(odd_documents.collect(), key=str)
    assert pseudonyms.pseudonymise(no_documents, "key").count() == 0


# made-up chat turns full of control strings
marked = st.lists(st.sampled_from(["<", "|", "\\", "<|turn|>", "<|text|>", "<|end|>", "end|>", "a", "\n"]), max_size=8).map("".join)


@settings(max_examples=500)
@given(st.lists(st.tuples(marked, marked), max_size=4))
def test_chat_round_trip(turns):
    assert [t[:2] for t in chat_format.parse(chat_format.render(turns))] == turns


def test_odd_conversations(spark):
    # made-up turns: ties, nulls, repeated rows
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "a"), (1, 1, "assistant", "b"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(turns).collect()}
    assert [t[:2] for t in chat_format.parse(found[1]["formatted"])] == [("", "a"), ("user", ""), ("assistant", "b"), ("assistant", "b")]
    assert [found[1]["formatted"][s["start"] : s["end"]] for s in found[1]["loss"]] == ["b", "b"]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_rules_match_sql(spark, scale):
    rows = url_templates.judge_pages(spark, data_dir(scale)).select("page_id", "host", "path", "rule").collect()
    assert sorted(map(tuple, rows)) == sorted(duckdb_rows(url_templates.PAGE_RULES_SQL, data_dir(scale))[1])


def test_templates_learn_from_ruled_pages(spark):
    # made-up urls: one branch of a host is blocked by rules, and a path that no rule names lies in each
    rows = [(i, f"http://Shop.example/{'bad' if i % 2 else 'good'}/{i}") for i in range(60)] + [(100, None), (101, "no url")]
    rules = [(f"shop.example/bad/{d}", "block") for d in range(1, 9)] + [(f"shop.example/good/{d}", "allow") for d in range(1, 9)]
    pages = spark.createDataFrame([*rows, (90, "http://shop.example/bad/9"), (91, "http://shop.example/good/9")], "page_id bigint, url string")
    found = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert (found[90]["rule"], found[90]["verdict"], found[91]["verdict"]) == (None, "block", "allow")
    assert (found[100]["host"], found[101]["path"]) == ("", "") and len(found) == 64
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_templates_learn_from_labelled_texts(spark, tmp_path):
    # made-up texts and pages: no rule fits the host, and one of its branches carries the texts of poor quality
    texts = [(i, f"Text {i} has one sentence that is long enough to be known again. It has R&D number {i} in another one, which is as long.") for i in range(40)]
    pages = [
        (i, f"https://shop.example.net/{'bad' if i % 2 else 'good'}/{i}", f"<nav>Menu</nav><article><h1>Text</h1><p>{t.replace('&', '&amp;').replace('long', '<b>long</b>')}</article>")
        for i, t in texts
    ]
    pages += [(90, "https://shop.example.net/bad/x", "<p>new"), (91, "https://shop.example.net/good/x", None)]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(30)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = url_templates.judge_pages(spark, str(tmp_path)).collect()
    assert {r["page_id"]: r["verdict"] for r in rows if r["page_id"] < 90} == {i: "block" if i % 2 else "allow" for i, _ in texts}
    assert len(rows) == 42 and all(r["rule"] is None for r in rows)


def test_article_text():
    page = "<p>menu</p><article><h1>A</h1>x &lt; y<br>b<i>o</i>ld<script>var a = '</p>'</script></article><footer>f</footer>"
    assert page_labels.article_text(page).split() == ["x", "<", "y", "bold"]
