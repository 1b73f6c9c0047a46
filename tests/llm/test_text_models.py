import random

from aerowx.llm import html_text, language, preferences, quality

# Invented vocabularies with letters of their own.
WORDS = {"aa": ["tal", "mek", "orn", "sul"], "bb": ["zix", "quv", "wyj", "xop"]}


def test_language_of_unseen_texts(spark, odd_docs, empty):
    draws = random.Random(4)
    rows = [(" ".join("".join(draws.choices(WORDS[lang], k=2)) for _ in range(30)), lang) for lang in WORDS for _ in range(60)]
    model = language.fit(spark.createDataFrame(rows[::2], "text string, lang string"))
    found = spark.createDataFrame(rows[1::2], "text string, lang string").withColumn("p", language.classifier(model)("text")).collect()
    assert all(r.p.lang_pred == r.lang and 0 <= r.p.score <= 1 for r in found)
    odd = {str(r.doc_id): r.p.lang_pred for r in odd_docs.withColumn("p", language.classifier(model)("text")).collect()}
    assert odd["2"] == odd["3"] == odd["4"] == odd["6"] == "und"
    nothing = language.fit(empty)
    assert {r.p.lang_pred for r in odd_docs.select(language.classifier(nothing)("text").alias("p")).collect()} == {"und"}


def test_character_ngrams_of_pieces_equal_those_of_the_whole(monkeypatch):
    count = lambda text: sum(len(g) for g in language.char_ngrams(text))
    text = "abcdefghij" * 30
    whole = sorted(x for g in language.char_ngrams(text) for x in g)
    monkeypatch.setattr(language, "PIECE", 7)
    assert sorted(x for g in language.char_ngrams(text) for x in g) == whole and count("ab") == 3


def test_resampling_keeps_unlabelled_good_texts(spark, odd_docs, empty):
    draws = random.Random(5)
    good = lambda: " ".join(draws.choices(["the", "river", "runs", "to", "a", "sea", "of", "glass"], k=60))
    junk = lambda: " ".join(draws.choices(["###", "$$$", "|", "buy", "now", "!!!"], k=60))
    docs = spark.createDataFrame([(i, junk() if i % 5 == 0 else good()) for i in range(1000)], "doc_id long, text string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 5 > 0) as quality")
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert len(kept & {i for i in range(1000) if i % 5}) >= 780 and len(kept & set(range(0, 1000, 5))) <= 5
    assert quality.resample(odd_docs, labels.limit(0)).columns == odd_docs.columns
    assert quality.resample(empty, labels).count() == 0


def test_kth_largest(spark):
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 9, 9, 3, -2]], "key double")
    assert [quality.kth_largest(values, k) for k in (1, 2, 3, 4, 5)] == [9, 9, 5, 3, 1]


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies to make this site work for you and for all of us.</div>
%s<div id="comments"><p>This is a comment by a reader who has read all of the article and did not like it.</p></div>
<form>Sign up <input></form><footer>&copy; us</footer></body></html>"""
LONG = "This is the story of a town that was on the river, and of the people who lived in it for a long time."


def test_main_text():
    body = f"<h1>A  title</h1><p>{LONG}</p><p>Short &amp; <b>bo</b>ld.</p><p>{LONG}<br>End"
    want = f"A title {LONG} Short & bold. {LONG} End"
    assert html_text.main_text(PAGE % f"<article>{body}</article>") == want
    assert html_text.main_text(PAGE % f"<div>{body}</div>") == want
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_main_text_in_languages_without_known_stop_words():
    menu = "<ul><li><a href='/'>Start</a></li></ul>"
    polish = "Miasto leżało nad rzeką, a jego mieszkańcy przez wiele lat budowali mosty, młyny oraz drewniane domy."
    chinese = "这座城市位于河边，居民们多年来一直在建造桥梁、磨坊和木屋。"
    for text in (polish, chinese, chinese * 4):
        body = f"<h1>1</h1><p>{text}</p><p>{text}</p><p>2</p>"
        want = f"1 {text} {text} 2"
        assert html_text.main_text(PAGE % f"<div>{body}</div>") == want
        assert html_text.main_text(PAGE % f"{menu}<div>{body}</div>{menu}") == want


def test_main_text_under_misleading_names_and_in_pages_without_end_of_head():
    page = f"<html><head><title>T</title>%s<p>{LONG}</p>%s<div id='comments'><article class='comment'>{LONG}</article></div>"
    for before, after in [
        ("</head><body><article class='has-sidebar'>", "</article>"),
        ("</head><body><article class='share'>", "</article>"),
        ("</head><body><div id='page' class='no-sidebar'><article>", "</article></div>"),
        ("</head><body><div class='sidebar'><div class='widget'><main>", "</main></div></div>"),
        ("</head><body><form><main>", "</main></form>"),
        ("<body><article>", "</article>"),
        ("<article>", "</article>"),
    ]:
        assert html_text.main_text(page % (before, after)).startswith(LONG), before
    assert html_text.main_text(page % ("<body><div class='no-sidebar'>", "</div>")).startswith(LONG)
    assert html_text.main_text(f"<div class='main-menu'>{LONG}</div><aside><article>{LONG}</article></aside>") == ""


def test_preference_pairs(spark):
    # Invented chat turns.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello!"), (2, 0, "user", "Same"), (3, 0, "user", "alone"), (1, 0, "user", "Hi")]
    rejected = [(1, 1, "assistant", "Go away"), (1, 0, "user", "Hi"), (1, 2, "user", None), (2, 0, "user", "Same"), (None, 0, "user", "x")]
    found = {r.conv_id: r for r in preferences.format_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {1, 2}
    r = found[1]
    assert (r.prompt_turns, r.prompt) == (1, "<|user|>\nHi<|end|>\n")
    assert r.chosen == "<|assistant|>\nHello!<|end|>\n"
    assert [r.rejected[s.start : s.stop] for s in r.rejected_spans] == ["Go away<|end|>\n"]
    assert found[2].chosen == found[2].rejected == "" and found[2].chosen_spans == []
