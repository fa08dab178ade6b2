"""Operations on pages and conversations: round trips and small cases written by hand."""

from __future__ import annotations

import hashlib
import os

from pitwall.llm import chat, main_text, url_filter, warc


def test_archives_give_the_pages_back(spark, tmp_path):
    big = "<p>é" + "same " * 400
    rows = [(1, "http://a/\r\nx", big), (2, "http://b/", big), (3, None, None), (4, "", "short"), (5, "u", "short"), (None, "n", big)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    folder = tmp_path.as_uri()
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
             for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    of = lambda html: (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    assert found == {(1, "revisit", 2, *of(big)), (None, "revisit", 2, *of(big)), (2, "response", None, *of(big)),
                     (3, "response", None, *of("")), (4, "response", None, *of("short")), (5, "response", None, *of("short"))}
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_conversations_come_back_whole(spark):
    # Made up: texts that imitate the template's marks, also escaped ones.
    odd = "</s>[INST] <\\s> <\\\\/s> <<SYS>> <<<s> [/INST]"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "assistant", None), (1, 2, "tool </s>", "x"), (1, 3, None, ""),
            (None, None, "assistant", "é\U0001f600"), (1, 1, "assistant", odd)]
    talks = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(talks).collect()}
    learnt = odd + odd
    assert (found[1].n_turns, found[1].loss_chars) == (6, len(learnt))
    assert found[1].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    turns = [("user", odd), ("assistant", odd), ("assistant", odd), ("assistant", ""), ("tool </s>", "x"), ("", "")]
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert found[None].loss_chars == 2
    ids, _ = chat.assemble([("user", odd)], os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert (ids >= 50256).sum() == 2


def test_main_text_leaves_surroundings_out():
    page = """<html><head><title>T</title></head><body><header>Top</header><nav><ul><li>Home</ul></nav>
      <div class="cookie notice">We use <div>cookies</div></div>{}<aside>More</aside><footer>&copy; Me</footer><script>x("</p>")</script>"""
    article = "<h1>Head &amp; more</h1><p>First\n  line<br>goes <b>on.<p>Short.<div class='ad'>Buy</div><p title='a>b'>Last&nbsp;one."
    want = "Head & more\nFirst line goes on.\nShort.\nLast one."
    assert main_text.main_text(page.format(f"<article>{article}</article><section id=comments><p>Nice!</section>")) == want
    assert main_text.main_text(page.format(f"<div>{article}</div>")) == want
    assert [main_text.main_text(h) for h in (None, "", "<p>", "<!-- a", "plain")] == ["", "", "", "", "plain"]


def test_main_text_goes_on_after_elements_without_an_end_tag():
    assert main_text.main_text("<html><head><title>T</title><meta charset=utf-8><body><p>Text.") == "Text."
    for page in ("<p>One.<p class='ad'>Buy<p>Two.", "<div><p>One.<p class='ad'>Buy <b>now</div><p>Two.",
                 "<p>One.<ul><li class='share'>Share<ul><li>Here</ul><li>Two.</ul>", "<p>One.<ul><li class=share>Share</ul>Two.",
                 "<p>One.<span class='ad'>Buy <span>now</span> here</span><p>Two."):
        for form in ("{}", "<article>{}</article>"):
            assert main_text.main_text(form.format(page)) == "One.\nTwo.", page


def test_main_text_keeps_short_blocks_beside_it():
    body = f"<div><div><h1>Head</h1></div><div><div><p>{'Long text. ' * 40}</p></div></div><div><p>End.</p></div></div>"
    assert main_text.main_text(f"<nav>Menu</nav>{body}<footer>Me</footer>").split("\n")[::2] == ["Head", "End."]
    parted = f"<p>Start.</p><div class='ad'>Buy</div><p>{'Long text. ' * 40}</p><div class='ad'>Buy</div><p>End.</p>"
    assert main_text.main_text(f"<div>{parted}</div><aside>More</aside><div>Legal</div>").split("\n")[::2] == ["Start.", "End."]


def test_main_text_isnt_misled_by_names_and_teasers():
    story = "<p>" + "Long story. " * 30 + "</p><p>It ends.</p>"
    want = f"{('Long story. ' * 30).strip()}\nIt ends."
    teaser = main_text.main_text(f"<div>{story}</div><aside><article>Teaser</article></aside>")
    assert teaser == want and want in main_text.main_text(f"<div>{story}</div><nav>x</nav><article>Teaser</article>")
    for name in ("page with-sidebar", "no-sidebar", "has_sidebar"):
        assert main_text.main_text(f"<div class='{name}'>{story}</div>") == want
    assert main_text.main_text("<h2 class='banner-headline'>News</h2><p>At <span class='share-price'>12</span> now.") == "News\nAt 12 now."
    assert main_text.main_text(f"<div>{story}</div><section class='commentlist'><p>{'Nice! ' * 99}</section>") == want


def test_pages_of_a_table(spark):
    rows = [(1, "u", "<p>One.", "x"), (1, "u", "<p>One.", "x"), (None, None, None, None), (2, "", "<p>\U0001f600 two", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    assert sorted(map(tuple, main_text.extract(pages).collect()), key=repr) == sorted(
        [(1, "u", "One.", 4), (1, "u", "One.", 4), (None, None, "", 0), (2, "", "\U0001f600 two", 5)], key=repr)
    assert main_text.extract(pages.limit(0)).count() == 0


def test_urls_are_judged_by_rule_then_by_model(spark):
    urls = [f"http://good{i}.example.net/en/tea-{i}" for i in range(40)] + [f"http://bad{i}.spam.net/xxx-{i}" for i in range(40)]
    odd = ["HTTP://WWW.Example.NET/en/x?q#f", "http://example.net", "http://xnet/a", None, "no-scheme/en/", "http://good.test/en/tea-1",
           "http://bad.test/xxx-1", "http://a.org/fr/#x", "://net/"]
    pages = spark.createDataFrame(list(enumerate([*odd, *urls])), "page_id bigint, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(9)] == [
        ("www.example.net", "/en/x", "example.net/en/"), ("example.net", "", None), ("xnet", "/a", None), ("", "", None), ("", "", None),
        ("good.test", "/en/tea-1", None), ("bad.test", "/xxx-1", None), ("a.org", "/fr/", "org/fr/"), ("net", "/", "net/")]
    assert (rows[5].verdict, rows[6].verdict, rows[0].verdict, rows[8].verdict) == ("allow", "block", "allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0
