import html
import re

from ledgermatch.llm import templates
from tests.llm.support import PAGES_SCHEMA, generate_text, run_sql, table
from tests.support import assert_same_rows, collect_by_key

# Neither layout has semantic tags or class names, so boilerplate can only be detected by comparing pages.
LAYOUTS = {
    "divs": """<div class=k1><div class=k2>The Daily Example</div>
        <ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div>
        <div class=k3><div class=k4><h1>{title}</h1>{first}<div class=k5>Sign up to read on.</div>{rest}
        <p>All views are the author's own.</p></div><div class=k6><p>{about}</p><p>{teaser}</p></div>
        <div class=k7>{comments}</div></div><div class=k9>Printed {teaser}</div>""",
    "table": """<table><tr><td><p>{about}</p><td><h1>{title}</h1>{first}{rest}<td>{teaser}<tr><td>{comments}</table>""",
}


def generate_page(host, page_num):
    lines = [
        generate_text(f"{host}{page_num}{line}", 4 if line == 0 else 25)
        for line in range(3 + page_num % 3)
    ]
    lines += ["A line that many articles share."] * (page_num % 2)
    parts = dict(
        title=lines[0],
        first=f"<p>{lines[1]}</p>",
        rest="".join(f"<p>{line}</p>" for line in lines[2:]),
        about=generate_text(host, 400),
        teaser=generate_text(page_num, 5, "bb"),
        comments="".join(
            f"<div class=k8><p>{generate_text(f'{page_num}{n}', 20, 'cc')}</p></div>"
            for n in range(page_num % 4)
        ),
    )
    return (
        f"https://{host}.test/{page_num}",
        LAYOUTS[host].format(**parts),
        "\n".join(lines),
    )


def test_templates_separate_articles_from_unmarked_boilerplate(cluster_like):
    pages = [
        generate_page(host, page_num) for host in LAYOUTS for page_num in range(12)
    ]
    outlines_df = templates.parse_page_outlines(
        table(
            cluster_like,
            PAGES_SCHEMA,
            [(key, *page[:2]) for key, page in enumerate(pages)],
        )
    )
    templates_df = templates.infer_templates(outlines_df)
    assert collect_by_key(
        templates.extract_slot_text(outlines_df, templates_df), "url", "text"
    ) == {url: text for url, _, text in pages}
    parent_by_class = {row.class_id: row.parent_class for row in templates_df.collect()}
    assert (
        list(parent_by_class.values()).count(None)
        == len(LAYOUTS)
        < len(parent_by_class)
    )
    assert set(parent_by_class.values()) <= {None, *parent_by_class}


def test_removes_unmarked_rotating_inline_ads_and_keeps_duplicated_leads(spark):
    ad_markup_by_host = {
        "always": "<div class=k2>{}</div>",
        "boxed": "<div class=k2><p>{}</div>",
        "often": "<p class=k2>{}",
    }
    rows, expected = [], {}
    for host, ad_markup in ad_markup_by_host.items():
        for page_num in range(16):
            story_id = min(page_num, 5) if host == "always" else page_num
            lines = [generate_text(f"{host}{story_id}{line}", 12) for line in range(4)]
            ad_text = generate_text(
                page_num % 3 if page_num < 15 else "shown once", 6, "bb"
            )
            ad_html = (
                ""
                if host == "often" and page_num % 4 == 0
                else ad_markup.format(ad_text)
            )
            page = (
                "<div class=k0><h1>{}</h1><p class=k1>{}<p>{}{shown}<p>{}</div>".format(
                    *lines, shown=ad_html
                )
            )
            expected[len(rows)] = "\n".join(lines)
            rows.append((len(rows), f"https://{host}.test/{page_num}", page))
    assert (
        collect_by_key(
            templates.extract_main_text(table(spark, PAGES_SCHEMA, rows)),
            "page_id",
            "text",
        )
        == expected
    )


def test_handles_single_pages_malformed_html_and_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    cases = {
        None: "",
        "": "",
        "bare  text < 3": "bare text < 3",
        "<nav><p>Only a menu</nav><script>if (a<b) x='</p>'</script><!-- <p>no -->": "",
        "<P title='a>b'>caf&eacute; &amp;amp; &#x1F600;\n<B>bo</b>ld<br>next</span></div><p>open": (
            "café &amp; 😀 bold\nnext\nopen"
        ),
        """<body class=has-sidebar><header><h1>Site</h1></header>
        <div class=cookieNotice>We use cookies, a lot of them.</div>
        <article><header><h1>Title</h1></header><p>One <span class=ad>Buy!</span>two.</p>
        <aside>Aside</aside><ul><li>a<li>b</ul>
        <form><p>Name</p></form><div id=comments><article><p>First! And a much longer one.</p></article></div></article>
        <footer>End</footer>""": "Title\nOne two.\na\nb",
        "<h1>Above</h1><form><div><p>Wrapped in a form.</p><h1>Own title</h1></div></form>": (
            "Wrapped in a form.\nOwn title"
        ),
        f"<p>&#{'1' * 5000}; &#{'0' * 5000}65;": "\ufffd A",  # Synthetic malformed input
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{long_text}<script>never closed": long_text,
    }
    rows = [(key, None, page) for key, page in enumerate(cases)]
    reprint_layout = (
        "<article><h1>Same</h1><p>The same story.</p></article><div>{}</div>"
    )
    rows += [(None, "http://copies.test/", "<div><p>Copy</p></div>")] * 9
    rows += [
        (100, "http://reprints.test/", reprint_layout.format(generate_text(key, 9)))
        for key in range(9)
    ]
    texts = [*cases.values(), *["Copy"] * 9, *["Same\nThe same story."] * 9]
    actual = templates.extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()
    assert_same_rows(
        actual,
        [(key, url, text, len(text)) for (key, url, _), text in zip(rows, texts)],
    )


def test_empty_input_returns_no_texts(spark):
    assert templates.extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = []
    for key, url, page in run_sql(sample_dir, "SELECT page_id, url, html FROM pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((key, url, text, len(text)))
    assert_same_rows(templates.page_texts(spark, sample_dir).collect(), expected)


def test_infers_template_for_minority_layout_on_same_host(cluster_like):
    page_counts = {"divs": 12, "table": 120}
    pages = [
        generate_page(layout, page_num)[1:]
        for layout, n_pages in page_counts.items()
        for page_num in range(n_pages)
    ]
    rows = [
        (key, f"https://mixed.test/{key}", page) for key, (page, _) in enumerate(pages)
    ]
    actual = collect_by_key(
        templates.extract_main_text(table(cluster_like, PAGES_SCHEMA, rows)),
        "page_id",
        "text",
    )
    assert [key for key, (_, text) in enumerate(pages) if actual[key] != text] == []


def test_duplicate_pages_with_own_layout_are_not_treated_as_boilerplate(spark):
    pages = [generate_page("divs", page_num)[1:] for page_num in range(60)]
    duplicate_text = generate_text("copied", 40)
    story = generate_text("story", 40)
    pages += [(f"<div class=m1><p>{duplicate_text}</p></div>", duplicate_text)] * 4
    reprint_layout = f"<div class=m2><h1>Title</h1><p>{story}</p></div><div class=k9>Printed {{}}</div>"
    pages += [
        (reprint_layout.format(generate_text(page_num, 5, "bb")), f"Title\n{story}")
        for page_num in range(4)
    ]
    rows = [
        (key, f"https://mixed.test/{key}", page) for key, (page, _) in enumerate(pages)
    ]
    actual = collect_by_key(
        templates.extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert [key for key, (_, text) in enumerate(pages) if actual[key] != text] == []


def test_extracts_full_article_across_containers_without_boilerplate(spark):
    lead, body, end = (
        f"<div class={name}><p>{{{name}}}</p></div>" for name in ("lead", "body", "end")
    )
    boilerplate = "<div class=k5>Sign up.</div><div class=k6><p>{about}<p>{teaser}</div><div class=k7>{comments}</div>"
    layouts = {
        "main": f"<main><h1>{{title}}</h1>{lead}{body}{end}{boilerplate}</main><div>{{teaser}}</div>",
        "nested": f"<div class=k1><h1>{{title}}</h1>{lead}<div class=k2>{body}{end}</div>{boilerplate}</div>",
        "bare": f"<div>{{teaser}}</div><h1>{{title}}</h1>{lead}{body}{end}{boilerplate}",
        "head": f"<div class=k1><div class=k2><h1>{{title}}</h1><p>{{lead}}</div>{body}{end}{boilerplate}</div>",
        "above": f"<div class=k1><h1>{{title}}</h1>{lead}<article>{body}{end}</article>{boilerplate}</div>",
        "named": f"<h1>Site</h1><div><p>{{teaser}}</div><div class=k1><h2>{{title}}</h2>{lead}{body}{end}</div>",
        "single": f"<main><h1>{{title}}</h1>{lead}{body}{end}<div class=comments><p>{{teaser}}</div></main>",
    }
    rows, expected = [], {}
    for host, layout in layouts.items():
        for page_num in range(1 if host == "single" else 12):
            sizes = {"title": 4, "lead": 30, "body": 90, "end": 25}
            parts = {
                name: generate_text(f"{host}{page_num}{name}", size)
                for name, size in sizes.items()
            }
            comments = "".join(
                f"<div class=k8><p>{generate_text(f'{page_num}{n}', 20, 'cc')}</div>"
                for n in range(page_num % 4)
            )
            page = layout.format(
                **parts,
                about=generate_text(host, 400),
                teaser=generate_text(page_num, 5, "bb"),
                comments=comments,
            )
            rows.append((len(rows), f"https://{host}.test/{page_num}", page))
            expected[rows[-1][1]] = "\n".join(parts.values())
    actual = collect_by_key(
        templates.extract_main_text(table(spark, PAGES_SCHEMA, rows)), "url", "text"
    )
    assert [url for url, text in expected.items() if actual[url] != text] == []
