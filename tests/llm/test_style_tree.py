"""Tests for main-text extraction on synthetic sites, with and without semantic markup."""

import html
import random
import re
from collections import Counter
from itertools import product

import pytest

from dealwake.llm.page_outline import parse_outline
from dealwake.llm.queries import page_main_texts, read_corpus_table
from dealwake.llm.style_tree import extract_main_text
from tests.llm.corpora import generate_text, table


def collect_extracted_text(spark, rows):
    result_df = extract_main_text(
        table(spark, rows, "page_id bigint, url string, html string")
    )
    return result_df.select("page_id", "text").collect()


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a&amp;b &#233;&nbsp;\n c<br>d<p>e<b>f</b>g", ["a&b é c d", "efg"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style>1 < 2",
            ["1 < 2"],
        ),
        (
            "<div>a<div>b</div>c<span hidden>no</span><p style='display: none'>no</p></div></b>",
            ["a", "b", "c"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><a title='>'>f",
            [*"abcdef"],
        ),
    ],
)
def test_parse_outline_extracts_text_blocks(page, blocks):
    assert [text for _, text in parse_outline(page)[1]] == blocks


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", article_html)).split())

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = {
        (
            page.page_id,
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    }
    assert set(page_main_texts(spark, sample_dir).collect()) == expected


def test_entropy_detects_boilerplate_without_semantic_markup(spark, without_broadcasts):
    rng = random.Random(1)
    legal_notice = generate_text(rng, 200)
    promo = generate_text(rng, 15)
    slogans = [generate_text(rng, 8), generate_text(rng, 8)]
    rows, expected = [], {}
    for n in range(30):
        paragraphs = [generate_text(rng, 40) for _ in range(1 + n % 4)] + [
            "A line that every article ends with."
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = f"<div>{slogans[n % 2]}</div><div>{body}<div class='k{n}'>{promo}</div></div><div><p>{legal_notice}</p></div>"
        rows.append((n, f"https://{'WWW.' * (n % 2)}site.example:80/{n}", page))
        expected[n] = " ".join(paragraphs)
    # Duplicates of one page make up a third of the site. On another site, the promo appears only once and is kept.
    rows += [(100 + n, *rows[0][1:]) for n in range(15)] + [
        (200, "http://other.example", f"<div class=k>{promo}</div>")
    ]
    expected |= dict.fromkeys(range(100, 115), expected[0]) | {200: promo}
    assert dict(collect_extracted_text(spark, rows)) == expected


LAYOUTS = [
    "<header><h1>{0}</h1></header><main><article><header>{title}</header>{body}<footer>{1}</footer></article>"
    "<section id=comments><article><p>{2}</p></article></section></main><aside>{3}</aside>",
    "<div class='page has-sidebar'><div class=cookieBar>{0}</div><div class=x>{title}<div class=y>{body}</div>"
    "<div class=ad-slot>{1}</div><form><label>{2}</label><input></form></div><div class=sidebar>{3}</div></div>",
    "<form><div><a href=/>{0}</a></div><table><tr><td><a href=/>{1}</a><td>{title}{body}</table></form>",
    "<div><a href=/>{0}</a></div><div>{title}{body}</div><div><div><p>{1}</p></div><div><p>{2}</p></div></div>",
]


def test_removes_boilerplate_that_varies_per_page(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for n in range(24):
        title = generate_text(rng, 4)
        paragraph = generate_text(rng, 60)
        list_item = generate_text(rng, 30)
        body = f"<p>{paragraph} <a href=/>link</a></p><h2>More</h2><ul><li>{list_item}</li></ul>"
        page = LAYOUTS[n % 4].format(
            *(generate_text(rng, 25) for _ in range(4)),
            title=f"<h1>{title}</h1>",
            body=body,
        )
        rows.append((n, f"http://host{min(n, 4)}.example/{n}", page))
        expected[n] = f"{title} {paragraph} link More {list_item}"
    assert dict(collect_extracted_text(spark, rows)) == expected


SPLIT_ARTICLES = [
    "<div class=intro><h1>{0}</h1><p>{1}</p></div><div class=body><p>{2}</p><p>{3}</p></div>",
    "<div class=top><div class=intro><h1>{0}</h1>{1}</div><div class=more>{2}</div></div><div class=end>{3}</div>",
    "<div class=intro><h1>{0}</h1>{1}</div><div><section>{2}</section><section>{3}</section></div>",
    "<div class=intro><h1>{0}</h1>{1}</div><div class=body><div>{2}</div><div>{3}</div></div>",
    "<div><h1>{0}</h1>{1}</div><div>{2}</div><div>{3}</div>",
    "<div class=intro><p>{0}</p><p>{1}</p></div><div class=body><p>{2}</p><p>{3}</p></div>",
]


def test_extracts_full_article_split_across_containers(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    site_configs = product(
        SPLIT_ARTICLES, ["{}", "<main>{}</main>"], [(30, 35, 35), (70, 15, 15)], [1, 5]
    )
    for site_id, (layout, wrapper, word_counts, num_pages) in enumerate(site_configs):
        legal_notice = (
            f"<div class=small>{generate_text(rng, 10)}</div>" if num_pages > 1 else ""
        )
        for _ in range(num_pages):
            parts = [generate_text(rng, word_count) for word_count in (4, *word_counts)]
            page = f"{wrapper.format(layout.format(*parts))}<aside>{generate_text(rng, 20)}</aside>{legal_notice}"
            expected[len(rows)] = " ".join(parts)
            rows.append((len(rows), f"http://host{site_id}.example", page))
    assert dict(collect_extracted_text(spark, rows)) == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 200_000)
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, None, "plain text", "plain text"),
        (None, "::", "<nav>menu</nav><footer>end</footer>", ""),
        (4, "http://b.example", f"<p>{long_text}", long_text),
        (5, "http://c.example", "<div>" * 5000 + "deep", "deep"),
        *[(6, "http://d.example", "<article><p>twice</article>", "twice")] * 2,
        *(
            (
                n,
                "http://e.example",
                f"<article><p>mirrored</article><footer>{n}</footer>",
                "mirrored",
            )
            for n in (7, 8)
        ),
    ]
    assert Counter(
        collect_extracted_text(spark, [case[:3] for case in cases])
    ) == Counter((case[0], case[3]) for case in cases)
    assert collect_extracted_text(spark, []) == []
