"""Each text operator against a brute-force version or an exact round trip, on small rows built here, odd ones included."""

import base64
import glob
import gzip
import hashlib
import io
import os
import re
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from trendlift.llm import bpe, chat, decontamination, extraction, language, licences, markup, ngram_join, quality, secrets, warc
from trendlift.llm.components import connected_components
from trendlift.llm.words import shingles, word_hashes

WORDS = "amber birch cedar delta ember frost grove heath inlet jetty knoll larch maple north ocean pearl quartz river stone tundra".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str((seed * 31 + i) % 97) for i in range(n))


def documents(spark, texts, **more):
    """Rows (doc_id, text) with a column that clashes with operator outputs."""
    rows = [(i, text, "mine") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, Kept string")


ODD = [None, "", " \n\t", "a", "a", "é ü 𝄞"]


def near_duplicate_components(texts, width, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "_BLOCK", 2)  # several blocks below one n-gram, so late pairs are needed
    base = sentence(1, 60).split()
    family = [" ".join([*base[:i], f"changed{i}", *base[i + 1 :]]) for i in range(0, 60, 4)]
    chain = [" ".join(base[:50] + [f"end{k}" for k in range(i)]) for i in range(8)]
    texts = [*ODD, *family, " ".join(base), " ".join(base).upper(), *chain, *[sentence(s, 40) for s in range(5, 12)], sentence(5, 40)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents(spark, texts), "doc_id", "text", width, percent).collect()}
    assert found == near_duplicate_components(texts, width, percent)


def test_a_common_phrase_does_not_pair_all_its_documents(spark, monkeypatch):
    """With two counters for all n-grams their rarity is unknown, so common ones get into the prefixes."""
    monkeypatch.setattr(ngram_join, "_ORDER_BITS", 1)
    # Two phrases whose hashes come first below one of the counters each.
    hashed = {int(shingles(word_hashes(f"once upon a time {i}".encode()), 5)[0]): f"once upon a time {i}" for i in range(2000)}
    phrases = [hashed[min(h for h in hashed if h >> 63 == half)] for half in (0, 1)]
    texts = [f"{phrases[i % 2]} " + " ".join(f"w{i}x{j}" for j in range(7)) for i in range(1500)]
    texts += [text + " more" for text in texts[:9]]
    met = []
    similar = ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, percent: met.append(pairs.select("a", "b").distinct().count()) or similar(pairs, percent))
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(documents(spark, texts), "doc_id", "text").collect()}
    assert found == {i: i - 1500 if i >= 1500 else i for i in range(len(texts))}
    assert 1000 < sum(met) < 32 * len(texts)  # all pairs below one phrase: 280,875


def test_versions_of_one_text_are_not_listed_by_second_phrases(spark, monkeypatch):
    """Versions that stay apart share most phrases, so listing them below pairs of phrases saves nothing."""
    monkeypatch.setattr(ngram_join, "_BLOCK", 4)
    base = sentence(3, 60).split()
    # Two changed words each: most versions share about half of their phrases.
    texts = [" ".join(f"v{i}" if j in (5 + i % 25, 30 + i * 7 % 25) else w for j, w in enumerate(base)) for i in range(60)]
    listed = []
    by_second_gram = ngram_join._by_second_gram

    def counted(*args):
        rows = by_second_gram(*args)
        listed.append(rows.count())
        return rows

    monkeypatch.setattr(ngram_join, "_by_second_gram", counted)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents(spark, texts), "doc_id", "text").collect()}
    assert found == near_duplicate_components(texts, 5, 80)
    assert sum(listed) < 2 * len(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert ngram_join.near_duplicates(documents(spark, []), "doc_id", "text").count() == 0


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}}


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(spark):
    import tiktoken

    ranks = bpe.read_ranks(bpe.default_ranks_file())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "it's <|endoftext|> 12345   x\u0085y\x1cz", "ab" * 5000, " " * 3000 + "a", sentence(3, 200)]
    rows = bpe.decode(bpe.with_ids_digest(bpe.encode(documents(spark, texts), "text"))).collect()
    for row in rows:
        text = row.text or ""
        assert row.token_ids == encoder.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        ids = b"".join(i.to_bytes(4, "little") for i in row.token_ids)
        assert (row.n_tokens, row.ids_sha256) == (len(row.token_ids), hashlib.sha256(ids).hexdigest())


def test_checked_tokens_equal_plain_ones(spark):
    docs = documents(spark, [*ODD, sentence(3, 50), "x" * 300, "日本語 " * 9])
    plain = {r.doc_id: r.token_ids for r in bpe.encode(docs, "text").collect()}
    checked = bpe.encode_checked(docs, "text").collect()
    assert {r.doc_id: r.token_ids for r in checked} == plain and all(r.round_trip for r in checked)


def test_secrets_by_form_and_linked_parts(spark):
    # Credentials below are made up for the test.
    access, digits = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef01234567"
    texts = [*ODD, f'Token = "{digits}" end', f"{access} AKIASHORT", "password: abc", "login=maria pwd=hunter22 host=db.example.com", "login=maria " + "x " * 200 + "pwd=hunter22", "ſecret=abcdefgh"]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(documents(spark, texts), "text").collect()}
    assert all(rows[i] == [] for i in range(len(ODD)))
    assert rows[6] == [("assign", 0, 33), ("hex", 9, 33)]
    assert rows[7] == [("access", 0, 20)] and rows[8] == []
    assert [kind for kind, _, _ in rows[9]] == ["weak_identifier", "weak_secret", "weak_endpoint"]
    assert rows[10] == [] and rows[11] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(documents(spark, texts), "text").collect()}
    assert clean[6] == '[secret]" end' and clean[0] is None and clean[8] == texts[8]


def test_leaks_are_found_whole_and_lightly_edited(spark):
    items = [sentence(s, n) for s, n in ((21, 15), (22, 30), (23, 59), (24, 4))]
    edited = items[2].split()
    edited[30] = "other"
    texts = [*ODD, *[f"{sentence(90 + i, 70)} {item.upper()} {sentence(80 + i, 9)}" for i, item in enumerate(items)], f"x {' '.join(edited)} y", " ".join(items[2].split()[:30]), sentence(70, 500)]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (9, None), (10, ""), (None, items[1])], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(6, 0), (7, 1), (8, 2), (9, 3), (10, 2)]
    assert all(r.first_word in (70, 1) for r in found)
    assert decontamination.find_leaks(documents(spark, texts), "doc_id", "text", benchmark.limit(0), "item_id", "text").count() == 0


@pytest.mark.parametrize("n, every", [(64, 21), (200, 25), (2000, 26)])
def test_leaks_of_long_items_are_found_with_edits_all_over(n, every):
    words = [f"{w}{i}" for i, w in enumerate(sentence(5, n).split())]
    replaced = [f"other{i}" if i % every == every - 1 and i < n - 5 else w for i, w in enumerate(words)]
    added = [x for i, w in enumerate(words) for x in ([w, "more"] if i % every == every - 1 else [w])]
    index = decontamination.Index([(1, " ".join(words).encode()), (2, sentence(6, 40).encode())])
    for edited in (replaced, added):
        found = index.leaks(f"{sentence(90, 70)} {' '.join(edited)} {sentence(80, 9)}".encode())
        assert [key for key, _, _ in found] == [1] and found[0][2] >= 0.8


def test_conversations_read_back_and_loss_covers_each_assistant_text(spark):
    # Turns are made up; some look like turn marks.
    said = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [("system", "\\<s>\\"), ("assistant", ""), ("assistant", "\\\\</s>\\"), ("a\nb\\n<|im_end|>", "𝄞é\n<|im_end|>\n"), ("assistant", "𝄞𝄞")],
        3: [("", "")],
    }
    rows = [(key, i, role, text) for key, turns in said.items() for i, (role, text) in enumerate(turns)]
    rows[-1] = (3, None, None, None)
    formatted = chat.format_conversations(spark.createDataFrame(rows, "c long, t long, role string, text string"), "c", "t", "role", "text")
    for row in formatted.collect():
        assert chat.read_turns(row.formatted) == said[row.conv_id]
        loss = [chat.unescape(row.formatted[a:b]) for a, b in row.loss_spans]
        assert loss == [text for role, text in said[row.conv_id] if role == "assistant" and text]
        assert len(row.loss_tokens) >= len(loss)


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}"


def test_main_text_drops_everything_around_the_article(spark):
    # Pages are made up for the test.
    around = '<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy</div>{}<div class="comments"><p>First!</p></div><aside>More</aside><footer>&copy; me</footer></body></html>'
    story = "<h1>Title &amp; more</h1><p><b>One  two<br>three.<p>" + "Long text here. " * 9 + '</p><script>var t="</p>";</script><div class="cookie-notice">Accept</div><form><p>Mail</p></form><ul><li>x<li>y</ul><p>Z'
    wanted = "\n\n".join(["Title & more", "One two three.", ("Long text here. " * 9).strip(), "x", "y", "Z"])
    html = [None, "", page(around.format(f"<article>{story}</article>")), page(around.format(f'<div class="post-12">{story}</div>')), page("<article><p>Only this."), "<p>bare"]
    pages = spark.createDataFrame([(i, h, "host" if i < 3 else f"host{i}") for i, h in enumerate(html)], "page_id long, html string, MAIN_TEXT string")
    found = {r.page_id: r.main_text for r in extraction.main_text(pages, "html", F.col("MAIN_TEXT")).collect()}
    assert found == {0: "", 1: "", 2: wanted, 3: wanted, 4: "Only this.", 5: "bare"}


def test_main_text_keeps_headline_and_all_parts_of_an_article():
    # Pages are made up for the test.
    long = "Long text here. " * 9
    links = "<div>" + "<p><a href='/'>Another story of the day</a></p>" * 3 + "</div>"
    nested = page(f"<article><h1>Head</h1><div class=wrap><div class=body><p>{long}</div></div><div>By me</div></article>{links}")
    split = page(f"<div><div class=intro><p>Short start.</div><div class=rest><p>{long}</div></div>{links}")
    assert extraction.extract(nested) == f"Head\n\n{long.strip()}\n\nBy me"
    assert extraction.extract(split) == extraction.extract(split, ">body>div>div.rest") == f"Short start.\n\n{long.strip()}"


def test_main_text_survives_boilerplate_names_and_forms_around_it():
    # Pages are made up for the test.
    long = "Long text here. " * 9
    comments = f'<div class="comments"><article class="comment-body"><p>{long * 3}</article></div>'
    story = f"<h1>Head</h1><p>{long}</p>"
    for body in (
        f'<div class="content has-sidebar">{story}{comments}</div>',
        f'<div class="content has-sidebar"><div class="text">{story}</div><div class="sidebar"><p>Aside</p></div></div>',
        f'<div id="header-wrap"><article>{story}</article>{comments}</div>',
        f'<form action="/"><div class="search">Find</div><div>{story}</div></form>',
        f'<div class="text">{story}</div>{comments}',
    ):
        assert extraction.extract(page(body)) == f"Head\n\n{long.strip()}", body


def test_main_text_keeps_words_and_headings_with_boilerplate_names():
    # Pages are made up for the test.
    long = "Long text here. " * 9
    comments = '<ol class="commentlist"><li><p>First!</p></li><li><div>Second.</div></li></ol>'
    sentence = 'Read the <a class="social-link">report</a> and <span class="search">this</span> today.'
    story = f'<h1 class="article-header">Head</h1><p>{long}</p><h2 class="section-header">Part</h2><p class="notice">{sentence}</p>'
    expected = f"Head\n\n{long.strip()}\n\nPart\n\nRead the report and this today."
    assert extraction.extract(page(f"<article>{story}{comments}</article>")) == expected
    assert extraction.extract(page(f"<div class=text>{story}</div>{comments}")) == expected


def test_markup_of_broken_pages():
    # Pages are made up for the test.
    def text(html):
        return [value for name, _, value in markup.tokens(html, frozenset(["script"])) if name is None]

    assert text("a<b>c</b><!-- <i> -->d<!x>e</>f") == ["a", "c", "d", "e", "f"]
    assert text("<p title='a > b'>x<p title=\"<i>\">y") == ["x", "y"]
    assert text("1 < 2 > 3 <b") == ["1 ", "<", " 2 > 3 ", "<b"]
    assert text("a<!-- b > c") == ["a"]
    assert text("<script>if (a</b>) </scripts></SCRIPT >x<script>y") == ["x"]
    assert text("it's <b title=it's>bold</b> 'x'") == ["it's ", "bold", " 'x'"]


@pytest.mark.parametrize("piece", ["<script ", "<div><p>ab cd</p>", "<a ", "<!--", "<a '", '<a ">', "<a><b>x</i>", "</div><p>", "<ul class=menu><li>", "<"])
def test_broken_pages_take_time_in_proportion_to_their_length(piece):
    def seconds(size):
        html = piece * (size // len(piece))
        start = time.process_time()
        extraction.extract(html)
        markup.text_between_tags(html)
        return time.process_time() - start

    seconds(1000)
    assert seconds(400_000) < 8 * max(seconds(100_000), 0.05)


@pytest.mark.parametrize("name", ["", " class=text"])
def test_main_text_prefers_a_short_article_to_a_long_list_of_links(spark, name):
    # Pages are made up for the test.
    links = "<div><ul>" + "".join(f"<li><a href='/{i}'>{'A long headline about something else ' * 3}</a>" for i in range(20)) + "</ul></div>"
    pages = spark.createDataFrame([(i, page(f"{links}<div{name}><h1>Head</h1><p>Short story {i}.</p></div>")) for i in range(3)] + [(3, page(links))], "id long, html string")
    found = {r.id: r.main_text for r in extraction.main_text(pages, "html", F.lit("host")).collect()}
    assert [found[i] for i in range(3)] == [f"Head\n\nShort story {i}." for i in range(3)]


def test_archives_round_trip_with_segments_and_revisits(spark):
    bodies = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", None, "", "x𝄞" * 70_000, "<p>é\r\n\r\nWARC/1.1\r\n</p>", "x𝄞" * 70_000, "\r\n", "\r\n\r\n\r\n\r"]
    pages = spark.createDataFrame([(i, "http://a/\n" if i else None, b) for i, b in enumerate(bodies)], "page_id long, url string, html string").coalesce(2)
    archive = warc.write_archive(pages, "page_id", "url", "html", segment_chars=50_000)
    keys = (warc.page_key("record_id").alias("page_id"), warc.page_key("refers_to").alias("stored"))
    rows = {r.page_id: r for r in warc.read_archive(spark, archive).select("*", *keys).collect()}
    assert len(rows) == len(bodies)
    assert {i: r.stored for i, r in rows.items() if r.stored is not None} == {2: 1, 4: 0, 5: 3}
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        assert rows[i].digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode() and rows[i].length == len(payload)
        assert (rows[i].kind, rows[i].payload, rows[i].intact) == ("revisit", None, None) if i in (2, 4, 5) else ("response", payload, True)

    # Every record is a gzip member of its own with the fields that the standard requires.
    members = []
    for file in glob.glob(f"{archive}/*.warc.gz"):
        rest = open(file, "rb").read()
        while rest:
            unpacked = zlib.decompressobj(wbits=31)
            members.append(unpacked.decompress(rest))
            rest = unpacked.unused_data
    assert len(members) == 3 + 4 + 3  # revisits, short responses, segments of the long one
    for member in members:
        ((fields, _),) = warc.parsed(io.BytesIO(member))
        assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys()
        assert fields["warc-type"] != "revisit" or "warc-profile" in fields


def test_reading_ordinary_archives(spark, tmp_path):
    # Records are made up for the test, in the forms that crawlers write.
    def record(kind, block, more="", number=[0]):
        number[0] += 1
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number[0]}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    typed = "Content-Type: application/http;\r\n msgtype=response\r\n"
    sha1 = lambda body: f"warc-payload-digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}\r\n"
    chunked = b"3;x=y\r\nabc\r\n1\r\nd\r\n0\r\n\r\n"
    files = {
        "a.warc.gz": [
            record("warcinfo", b"software: x\r\n\r\n"),
            record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http; msgtype=request\r\n"),
            record("response", http + b"\r\n\xff\xfe\r\n\r\nplain", typed + sha1(b"\xff\xfe\r\n\r\nplain")),
            record("response", http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked, typed + sha1(chunked)),
        ],
        "b.warc.gz": [
            record("response", http + b"Transfer-Encoding: chunked\r\n\r\n<p>decoded by the crawler", typed + sha1(b"other")),
            record("revisit", http + b"\r\n", typed + "WARC-Refers-To: <urn:uuid:4>\r\n"),
            record("resource", b"a note", "WARC-Target-URI: <file:note>\r\n"),
        ],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))
    rows = {r.record_id: (r.kind, r.payload and bytes(r.payload), r.intact, r.refers_to, r.url) for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert rows == {
        "urn:uuid:1": ("warcinfo", b"software: x\r\n\r\n", None, None, None),
        "urn:uuid:2": ("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", None, None, None),
        "urn:uuid:3": ("response", b"\xff\xfe\r\n\r\nplain", True, None, None),
        "urn:uuid:4": ("response", b"abcd", True, None, None),
        "urn:uuid:5": ("response", b"<p>decoded by the crawler", False, None, None),
        "urn:uuid:6": ("revisit", None, None, "urn:uuid:4", None),
        "urn:uuid:7": ("resource", b"a note", None, None, "file:note"),
    }
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(files["a.warc.gz"][2][:-20]))
    with pytest.raises(Exception, match="ends after"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_quality_counts_match_brute_force_and_clean_texts_stay(spark):
    clean = [" ".join(f"{w}{'abcdefghij'[(s + i) % 10]}" for i, w in enumerate(WORDS)).capitalize() + "." for s in range(40)]
    noisy = [" ".join(w + "$$$" for w in text.split()) for text in clean[:4]]
    texts = [*ODD, "one two three four five six\n" * 3, "a b c d e f a b c d e g\n\n \nz", *clean, *noisy]
    rows = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts), "text").collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i][c] for c in quality.COUNTS) == expected
        assert rows[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert all(rows[len(ODD) + 2 + i].kept for i in range(len(clean)))
    assert not any(rows[len(texts) - 1 - i].kept for i in range(len(noisy)))


def test_rules_that_often_misfire_on_good_texts_are_learnt_as_weak(spark):
    names = ["a", "b", "c", "d", "e", "f"]
    good = [((a, b, 1, 1, 1, 1), n) for a, b, n in ((1, 1, 6400), (1, -1, 1600), (-1, 1, 1600), (-1, -1, 400))]
    bad = [((a, b, -1, -1, -1, -1), 250) for a in (1, -1) for b in (1, -1)]
    patterns = spark.createDataFrame([(*votes, n) for votes, n in good + bad], [*names, "n"])
    share, right = quality.estimate(patterns, names)
    assert right["a"][1] < 0.85 and right["c"][1] > 0.95
    odds = {tuple(r[:6]): r.odds for r in patterns.select(*names, quality._log_odds(names, share, right).alias("odds")).collect()}
    assert all(odds[votes] > 0 for votes, _ in good) and all(odds[votes] < 0 for votes, _ in bad)


def test_licences_from_notices_and_the_nearest_directory(spark):
    files = [
        (1, "p/LICENSE", "Released under the MIT License.\n"), (2, "p/a/x.c", "int x;"), (3, "p/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        (4, "p/b/c/y.c", None), (5, "p/b/z.c", "/* All rights reserved. */\nint z;"), (6, "q/w.c", ""), (7, None, "text"), (8, "pb/v.c", "x"),
    ]
    found = licences.scan_licences(spark.createDataFrame(files, "id long, path string, text string"), "id", "path", "text").collect()
    assert {r.id: (r.licence, r.inherited_from) for r in found} == {
        1: ("MIT", None), 2: ("MIT", "p"), 3: ("Apache-2.0", None), 4: ("Apache-2.0", "p/b"), 5: ("Proprietary", None), 6: (None, None), 7: (None, None), 8: (None, None),
    }


def test_licence_words_are_found_without_splitting_texts(spark):
    texts = ["v2.0", "v 2.0.", "2.0.1", ".2.0", "(2.0)", "mit", "submit", "mit.", "mit.5", "x.mit", "é mit-x", "5mit", "submit mit", "", "mit\n2.0"]
    words = ["mit", "2.0", "v2.0", ".2.0"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    pairs = [(licences._has_word(F.col("text"), w), F.array_contains(licences._words(F.col("text")), w)) for w in words]
    for row in rows.select("text", *[c for pair in pairs for c in pair]).collect():
        assert row[1::2] == row[2::2], row.text


def test_licence_lines_need_one_of_the_heavy_words():
    weights = {"mozilla": 0.7, "public": 0.5, "license": 0.4, "the": 0.3, "of": 0.1}
    heavy = licences._indispensable([Row(notice="n", word=w, notice_weight=x) for w, x in weights.items()], 0.8)
    assert heavy == ["mozilla"]
    assert licences._indispensable([Row(notice="n", word=w, notice_weight=x) for w, x in weights.items()], 0.0) == sorted(weights)


def test_licences_from_headers_texts_and_tags(spark):
    gpl = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int x;"""
    mit = """Copyright (c) 2020 Foo Inc. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """Copyright (c) 2020, Foo Inc. All rights reserved.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY"""
    third = """3. Neither the name of Foo Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission."""
    texts = {
        "Proprietary": "Copyright (c) 2020 Foo Inc. All rights reserved.", "GPL-3.0": gpl.format(3), "GPL-2.0": gpl.format(2), "MIT": mit,
        "BSD-3-Clause": bsd.format(third), "BSD-2-Clause": bsd.format(""), "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0\nx = 1", None: "The conditions are good and she has all the rights to it.",
    }
    files = [(i, f"{i}/LICENSE", text) for i, text in enumerate(texts.values())] + [(100 + i, f"{i}/x.c", "int x;") for i in range(len(texts))]
    found = {r.id: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "id long, path string, text string"), "id", "path", "text").collect()}
    assert found == {start + i: name for start in (0, 100) for i, name in enumerate(texts)}


def test_languages_on_held_out_labels(spark, data_dir):
    """Half of the documents lose their declared language; it is found again from text and source."""
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    hidden = docs.withColumn("declared", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    odd = spark.createDataFrame([(-1, None, None, "src0"), (-2, "", "en", None), (-3, "123 !", "de", "src1")], "doc_id long, text string, declared string, source string")
    rows = hidden.unionByName(odd, allowMissingColumns=True)
    found = language.identify_languages(rows, "doc_id", "text", ["en", "de", "fr", "es"], declared=F.col("declared"), host=F.col("source")).collect()
    held_out = [r for r in found if r.doc_id >= 0 and r.doc_id % 2]
    assert sum(r.language == r.lang for r in held_out) >= 0.97 * len(held_out)
    assert all(r.kept == (r.doc_id >= 0) for r in found if r.doc_id < 0 or r.declared)
    assert language.identify_languages(rows.limit(0), "doc_id", "text", ["en", "de"]).count() == 0


def test_texts_in_other_languages_are_rejected(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang", "source")
    others = [
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    ]
    rows = docs.unionByName(spark.createDataFrame([(-1 - i, text, lang, "src0") for i, text in enumerate(others) for lang in (None, "en")], docs.schema))
    found = language.identify_languages(rows, "doc_id", "text", ["en", "de", "fr", "es"], declared=F.when(F.col("doc_id") >= 0, F.col("lang")), host=F.col("source")).collect()
    assert all(r.kept == (r.doc_id >= 0) for r in found)
