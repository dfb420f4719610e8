"""Tests for main-content extraction. All pages are synthetic."""

import html
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from stargauge.llm import jobs
from stargauge.llm.dom import KINDS, TEXT, Forest
from stargauge.llm.dom_features import Features
from stargauge.llm.dom_names import PRIOR_WORDS
from stargauge.llm.extraction import (
    PRIOR_MODEL,
    ContentModel,
    extract_main_text,
    fit_content_model,
    fit_on_sites,
)
from stargauge.llm.html_tokens import DATA, END, START, tokenize_html
from stargauge.llm.site_labels import SitePages, aggregate_slot_stats
from stargauge.llm.tree_model import UNLABELLED, TreeModel
from stargauge.sources.tables import read_table
from tests.llm.corpora import to_multiset, frame, make_random_text

LAYOUTS = {
    "semantic": "<header><h2>{short}</h2><nav>{links}</nav></header><main><article>{article}</article>"
    "<section id=comments><article><p>{long}</p></article><article><p>{long}</p></article></section></main>"
    "<aside><p>{long}</p></aside><footer><p>{short}</p></footer>",
    "classes": "<div class=cookieNotice><p>{long}</div><div class='top-menu'>{links}</div><div class=post-body>"
    "{article}</div><div class=sidebar><h3>{short}</h3><p>{long}</div><div class=comment><p>{long}<p>{long}</div>",
    "interrupted": "<nav>{links}</nav><div class=ad>{short}</div><article>{article}<div class='ad'><p>{long}</div>"
    "<form><label>{short}</label><button>Send</button></form><div class=comments><p>{long}</p></div></article>",
    "wrapped": "<form><div class=menu>{links}</div><div id=content>{article}</div><div id=footer>{short}</div></form>",
    "bare": "<div>{links}</div><div><div>{article}</div><div>{links}</div></div><div>{short}</div>",
    "anonymous": "<div class=x1><p>{short}</p>{links}</div><div class=x2><div class=x3>{article}{links}</div>"
    "<div class=x4><h3>{short}</h3><p>{long}</p>{links}</div></div><div class=x5><h3>{short}</h3>"
    "<div><div><a href=/u>{short}</a></div><p>{long}</p></div><div><b>{short}</b><p>{long}</p></div></div>",
    "table": "<table><tr><td>{links}<td>{article}<tr><td>{short}</table>",
}
SCHEMA = "page_id BIGINT, url STRING, html STRING"

FIRST, SECOND, OTHER = (
    f"{make_random_text(random.Random(seed), 40)}." for seed in range(3)
)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"Title\n{FIRST}\n{SECOND}"
MISLEADING_PAGES = {
    f'<p>Site</p><div class="content-sidebar-wrap"><main><article>{STORY}</article></main></div>': STORY_TEXT,
    f'<p>Site</p><div class="content-sidebar-wrap"><div>{STORY}</div><div class=sidebar><p>{OTHER}': STORY_TEXT,
    f'<p>tagline</p><article class="post comments-open">{STORY}</article>': STORY_TEXT,
    f'<p>tagline</p><article class="post comments-open"><p>{FIRST}</article>': FIRST,
    f'<article>{STORY}<section id="side-effects"><h2>Side effects</h2><p>Few.': f"{STORY_TEXT}\nSide effects\nFew.",
    f'<article>{STORY}<section id="related-work"><p>{OTHER}': f"{STORY_TEXT}\n{OTHER}",
    f'<article>{STORY}<h2><span id="Advertising">Advertising</span></h2>': f"{STORY_TEXT}\nAdvertising",
    f'<article>{STORY}<section id="comments-section"><h2>Comments</h2>{f"<p>{OTHER}" * 20}': STORY_TEXT,
    f'<article>{STORY}<section id="related-posts"><h2>More</h2><p><a href=/>Another story</a>': STORY_TEXT,
    f"<main><article>{STORY}<p>{OTHER}</article><article><p>{FIRST}</article>": f"{STORY_TEXT}\n{OTHER}\n{FIRST}",
    f"<main><article>{STORY}</article><article><h2><a href=/>Next</a></h2><p>{OTHER}</article>": STORY_TEXT,
    f'<article>{STORY}<span class="advert">Buy now</span><ins class="adsbygoogle">{OTHER}</ins>': STORY_TEXT,
    f'<article><p>{FIRST} <span class="advert">Buy now!</span> {SECOND}': f"{FIRST} {SECOND}",
    "<article><p>On the <em class=side>left</em> <b class=x>bank</b>.<amp-ad>Buy</amp-ad>": "On the left bank.",
    "<article><pre>x = 1 <span class=comment># one</span></pre>": "x = 1 # one",
    f"<article>{STORY}<div class=social-history><p>{OTHER}<p>{OTHER}": f"{STORY_TEXT}\n{OTHER}\n{OTHER}",
    f"<article>{STORY}<div class=notice-box><h4>Notice</h4><p>We have moved.</div>": STORY_TEXT,
    f"<article>{STORY}<div class=cookie-notice><p>{OTHER}<p>{OTHER}</div>": STORY_TEXT,
    f"<article>{STORY}<h2 class=section-header>Sums</h2><table><tr class=header><th>Year": f"{STORY_TEXT}\nSums\nYear",
    "<article><h1>Title</h1>"
    f"<div class='builder-widget text-editor'><p>{FIRST}</div><div class='builder-widget text-editor'><p>{SECOND}</div>"
    f"<div class=comments-area><p>{OTHER}": STORY_TEXT,
    f"<div class='widget Blog'><h3>Title</h3><div class=post-body>{FIRST}<br>{SECOND}</div></div><p>Theme": STORY_TEXT,
    f"<section>{STORY}</section><section><h2>More</h2><p>{OTHER}</section><div>Imprint": f"{STORY_TEXT}\nMore\n{OTHER}",
    f"<div id=cookie-consent><h2>Cookies</h2>{f'<p>{OTHER}' * 9}</div><div><h2>Title</h2><p>{FIRST}": f"Title\n{FIRST}",
    f"<aside><h3>About</h3><p>{OTHER}</aside><section id=comments><article><p>{FIRST}</article></section>": "",
    f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By us</header><p>{FIRST}<p>{SECOND}": STORY_TEXT,
    f"<div><div class=post-header><h1>Title</h1>By us</div><div class=post-body><p>{FIRST}<p>{SECOND}": STORY_TEXT,
    f"<article>{STORY}<section><header><h2>More</h2></header><p>{OTHER}": f"{STORY_TEXT}\nMore\n{OTHER}",
    f"<article>{STORY}<header class=comments-header><h2>Your views</h2><p>Be kind.</header>": STORY_TEXT,
    f"<article><header>{STORY}</header></article>": STORY_TEXT,
    f"<article>{STORY}<section id=cookies><h2>2. Cookies</h2><p>{OTHER}": f"{STORY_TEXT}\n2. Cookies\n{OTHER}",
    f"<article>{STORY}<section id=cookies><h2>Your choice</h2><p>{OTHER}": STORY_TEXT,
    f"<article>{STORY}<section id=comments><h2>Comments</h2>{f'<p>{OTHER}' * 20}": STORY_TEXT,
    f"<article>{STORY}<section>{f'<article><p>{OTHER}</article>' * 9}": STORY_TEXT,
    f"<article><h1>Title</h1><div><article><p>{FIRST}</article><article><p>{SECOND}</article>": STORY_TEXT,
    f"<article>{STORY}<div><article><h2>More</h2><p>{OTHER}</article>": f"{STORY_TEXT}\nMore\n{OTHER}",
    f"<article>{STORY}<div itemprop=comment><p>{OTHER}</div><div aria-label=Advertisement><p>{OTHER}": STORY_TEXT,
    f"<article>{STORY}<div data-component=ad-slot>Buy</div><div data-comment-id=2>End.": f"{STORY_TEXT}\nEnd.",
    f"<article><h1>Title</h1><p>Lead.<div class='article-body ad-enabled'><p>{FIRST}": f"Title\nLead.\n{FIRST}",
    f"<article>{STORY}<div class=post-comments-area>{f'<p>{OTHER}' * 9}": STORY_TEXT,
    f"<h2>Site</h2><main><h1>Title</h1><div><article><p>{FIRST}<p>{SECOND}": STORY_TEXT,
    f"<article>{STORY}<section aria-label='The social side'><p>{OTHER}": f"{STORY_TEXT}\n{OTHER}",
}

# Site templates whose class and ID names are in no word list. The unseen ones rearrange the same components.
SEEN_TEMPLATES = [
    "<div class=kopf>{links}</div><article>{title}{lead}{advert}{rest}{quote}{comments}</article>{notice}",
    "<p class=zeile>Start</p>{links}<div class='zeile inhalt'>"
    "{title}{notice}{lead}{quote}{rest}{advert}{comments}</div>",
    "{links}<main>{title}<div class=zeile>{lead}{rest}{quote}</div>{notice}{comments}{advert}</main>",
]
UNSEEN_TEMPLATES = [
    "<table><tr><td>{links}<td>{notice}{title}{advert}{lead}{rest}{comments}</table>",
    "<div><article>{advert}{title}<div class=zeile>{lead}</div>{quote}{rest}{notice}</article></div>{links}",
    "<section class=beitrag>{title}{lead}{advert}{quote}{advert}{rest}</section>{comments}{links}",
    "<nav>{links}</nav><main><article>{title}{lead}{rest}</article></main><footer>{notice}</footer>",
]


def make_site_pages(templates, n, seed):
    """Yield ``(url, html, main_text)`` for ``n`` pages per template. Only articles and comments are unique per page."""
    rng = random.Random(seed)
    for site, template in enumerate(templates):
        links = (
            "<ul>"
            + "".join(
                f"<li><a href=/x>{make_random_text(rng, 2)}</a>" for _ in range(5)
            )
            + "</ul>"
        )
        notice, *adverts = (f"<p>{make_random_text(rng, 20)}.</p>" for _ in range(4))
        for page_index in range(n):
            title = make_random_text(rng, 6)
            paragraphs = [
                f"{make_random_text(rng, rng.choice([8, 30, 60]))}."
                for _ in range(rng.randint(2, 5))
            ]
            lines = {
                "title": [title],
                "lead": [f"{make_random_text(rng, 50)}."],
                "rest": paragraphs,
                "quote": [f"{make_random_text(rng, 12)}."],
            }
            parts = {
                name: "".join(f"<p>{line}</p>" for line in part_lines)
                for name, part_lines in lines.items()
            }
            comments = [
                f"<div><p>{make_random_text(rng, 40)}.</p><a href=#>Antworten</a></div>"
                for _ in range(rng.randint(0, 6))
            ]
            parts |= {
                "title": f"<h1>{title}</h1>",
                "quote": f"<div class=zitat>{parts['quote']}</div>",
                "advert": f"<div class='zeile werbung'>{rng.choice(adverts)}</div>",
                "notice": f"<div class=hinweis>{notice}</div>",
                "comments": f"<div id=kommentare><h3>Kommentare</h3>{''.join(comments)}</div>",
            }
            page = f"<title>{title} | Site {site}</title>{template.format(links=links, **parts)}"
            content_lines = [
                line
                for name in re.findall("{(.*?)}", template)
                for line in lines.get(name, [])
            ]
            yield f"https://site{site}.example.org/{page_index}", page, "\n".join(
                content_lines
            )


def make_labelled_pages(n, seed):
    rng = random.Random(seed)
    for _, (name, layout) in product(range(n), LAYOUTS.items()):
        title = make_random_text(rng, 5)
        lead = make_random_text(rng, 80) + "."
        paragraphs = [
            lead,
            *[
                make_random_text(rng, rng.choice([2, 20, 60])) + "."
                for _ in range(rng.randint(1, 6))
            ],
        ]
        article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        links = (
            "<ul>"
            + "".join(
                f"<li><a href=/x>{make_random_text(rng, 2)}</a>"
                for _ in range(rng.randint(2, 8))
            )
            + "</ul>"
        )
        page = layout.format(
            article=article,
            links=links,
            short=make_random_text(rng, 6),
            long=make_random_text(rng, 50) + ".",
        )
        yield name, page, "\n".join([title, *paragraphs])


def run_extraction(spark, pages, model=PRIOR_MODEL):
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(frame(spark, rows, SCHEMA), model).collect()
        )
    ]


def extract_texts_locally(pages):
    forest = Forest(pages)
    return forest.joined(PRIOR_MODEL.content(forest) >= 0.5)


def find_failing_layouts(spark, model):
    names, pages, expected_texts = zip(*make_labelled_pages(15, seed=2))
    return [
        name
        for name, actual, expected in zip(
            names, run_extraction(spark, pages, model), expected_texts
        )
        if actual != expected
    ]


def make_small_model():
    rng = np.random.default_rng(0)
    forest = Forest(["<div><p>a</p><ul><li>b</ul>c</div><h1>d</h1>", "e"])
    model = TreeModel(rng.normal(size=3), rng.normal(size=(len(KINDS), 2, 2)))
    labels = np.where(forest.kind == TEXT, np.arange(len(forest.kind)) % 2, UNLABELLED)
    return forest, rng.normal(size=(len(forest.kind), 3)), model, labels


def enumerate_assignments(forest, features, model, labels=None):
    states = np.array(list(product([0, 1], repeat=len(features))))
    if labels is not None:
        states = states[((states == labels) | (labels == UNLABELLED)).all(axis=1)]
    child = np.flatnonzero(forest.parent >= 0)
    edge_scores = model.couplings[
        forest.kind[child], states[:, forest.parent[child]], states[:, child]
    ]
    return states, np.exp(states @ features @ model.weights + edge_scores.sum(axis=1))


def test_marginals_match_brute_force_enumeration():
    forest, features, model, labels = make_small_model()
    for evidence in (None, labels):
        states, potentials = enumerate_assignments(forest, features, model, evidence)
        assert model.marginals(forest, features, evidence)[0] == pytest.approx(
            potentials @ states / potentials.sum()
        )


def test_log_likelihood_gradient_matches_finite_differences():
    forest, features, model, labels = make_small_model()
    params = np.concatenate([model.weights, model.couplings.ravel()])

    def compute_log_likelihood(theta):
        perturbed_model = TreeModel(theta[:3], theta[3:].reshape(-1, 2, 2))
        clamped_z, free_z = (
            enumerate_assignments(forest, features, perturbed_model, evidence)[1].sum()
            for evidence in (labels, None)
        )
        return np.log(clamped_z / free_z)

    numerical_gradient = [
        (compute_log_likelihood(params + step) - compute_log_likelihood(params - step))
        / 2e-5
        for step in 1e-5 * np.eye(len(params))
    ]
    assert model.gradient(forest, features, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_supervised_model_generalises_to_held_out_pages(spark):
    labelled_df = frame(
        spark,
        [row[1:] for row in make_labelled_pages(20, seed=1)],
        "html STRING, main_text STRING",
    )
    assert (
        find_failing_layouts(spark, fit_content_model(labelled_df, max_pages=100)) == []
    )


def test_model_trained_on_one_layout_generalises_to_others(spark, sample_dir):
    model = fit_on_sites(read_table(spark, sample_dir, "pages"))
    assert find_failing_layouts(spark, model) == []
    assert run_extraction(spark, MISLEADING_PAGES, model) == list(
        MISLEADING_PAGES.values()
    )


def test_extracts_main_text_despite_misleading_class_and_id_names(spark):
    assert run_extraction(spark, MISLEADING_PAGES) == list(MISLEADING_PAGES.values())


@pytest.mark.parametrize("depth", [500, 520, 20_000])
def test_removes_boilerplate_at_any_nesting_depth(spark, depth):
    nested_divs = "<div>" * depth
    boilerplate = (
        f"<div class=comment><p>{OTHER}</p></div><footer><p>{OTHER}</p></footer>"
    )
    pages = [
        f"{nested_divs}<article>{STORY}</article>{boilerplate}",
        f"<article>{STORY}{nested_divs}<p>Deep.</p>{boilerplate}",
    ]
    assert run_extraction(spark, pages) == [STORY_TEXT, f"{STORY_TEXT}\nDeep."]
    assert Forest(pages).depth.max() > depth


def test_site_trained_model_outperforms_prior_and_word_list_on_unseen_layouts(spark):
    training_rows = [
        (None, url, page)
        for url, page, _ in make_site_pages(SEEN_TEMPLATES, 12, seed=1)
    ]
    model = fit_on_sites(frame(spark, training_rows, SCHEMA))
    assert max(model.words[word] for word in ("kommentare", "werbung", "hinweis")) < -8
    assert not {"zeile", "inhalt", "zitat"} & set(model.words)

    _, pages, expected = zip(*make_site_pages(UNSEEN_TEMPLATES, 15, seed=2))
    forest = Forest(pages)
    features = Features(forest, PRIOR_WORDS)
    matches_word_list = forest.is_within(
        features.names.where(
            lambda _, words: any(word in PRIOR_WORDS for word in words)
        )
    )
    baseline_texts = forest.joined(
        features.columns["text_in_core"]
        & ~features.columns["text_in_menu"]
        & ~matches_word_list
    )
    trained_accuracy, prior_accuracy, baseline_accuracy = (
        np.mean(np.array(texts) == np.array(expected))
        for texts in (
            run_extraction(spark, pages, model),
            run_extraction(spark, pages),
            baseline_texts,
        )
    )
    assert trained_accuracy == 1 and max(prior_accuracy, baseline_accuracy) < 0.5

    german_class_pages = [
        f"<article>{STORY}<div class={name}><p>{OTHER}</div></article>"
        for name in ("kommentare", "werbung")
    ]
    assert run_extraction(spark, [*german_class_pages, *MISLEADING_PAGES], model) == [
        STORY_TEXT,
        STORY_TEXT,
        *MISLEADING_PAGES.values(),
    ]
    assert find_failing_layouts(spark, model) == []


def test_site_labels_are_correct_and_ignore_tag_and_class_semantics(spark):
    def label_lines(pages):
        sample = SitePages([0] * len(pages), pages)
        slot_stats = aggregate_slot_stats(
            frame(spark, [(0, page) for page in pages], "site BIGINT, html STRING"),
            sample.slot,
        )
        forest = sample.forest
        return list(
            zip(
                forest.page[forest.runs],
                forest.texts,
                np.concatenate([*sample.labels(slot_stats)]),
            )
        )

    _, pages, texts = zip(*make_site_pages(SEEN_TEMPLATES[:1], 12, seed=3))
    labelled_lines = label_lines(pages)
    assert {label for *_, label in labelled_lines} == {0, 1, UNLABELLED}
    assert all(
        label in (UNLABELLED, line in texts[page].split("\n"))
        for page, line, label in labelled_lines
    )
    renamed_pages = [
        page.replace("article>", "aside>").replace("werbung", "story") for page in pages
    ]
    assert label_lines(renamed_pages) == labelled_lines
    assert {label for *_, label in label_lines(pages[:2] * 6)} == {UNLABELLED}


def test_left_and_right_feature_products_match_dense_matrix():
    features = Features(Forest(MISLEADING_PAGES), PRIOR_WORDS)
    rng = np.random.default_rng(0)
    basis_vectors = np.eye(len(features.columns) + len(features.names.vocabulary))
    matrix = np.column_stack([features @ vector for vector in basis_vectors])
    values = rng.normal(size=len(matrix))
    weights = rng.normal(size=matrix.shape[1])
    assert values @ features == pytest.approx(
        values @ matrix
    ) and features @ weights == pytest.approx(matrix @ weights)


def test_training_labels_override_prior(spark):
    _, pages, texts = zip(*make_labelled_pages(80, seed=1))
    body_texts = [text.partition("\n")[2] for text in texts]
    model = fit_content_model(
        frame(spark, zip(pages[7:], body_texts[7:]), "html STRING, main_text STRING")
    )
    assert run_extraction(spark, pages[:7], model) == body_texts[:7]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert to_multiset(jobs.extract_pages(spark, sample_dir)) == to_multiset(expected)

    # Site-derived labels alone give the same result, starting from zero weights and an empty vocabulary.
    zero_model = ContentModel(
        TreeModel(0 * PRIOR_MODEL.tree.weights, 0 * PRIOR_MODEL.tree.couplings), {}
    )
    pages = read_table(spark, sample_dir, "pages")
    assert not to_multiset(extract_main_text(pages, zero_model)) & to_multiset(expected)
    assert to_multiset(
        extract_main_text(pages, fit_on_sites(pages, start=zero_model))
    ) == to_multiset(expected)


def test_handles_edge_case_markup(spark):
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>All rights reserved.</footer>": "",
        "<article><p> a &amp;\n <b>b</b>c &#x1F600;&eacute; <p>d<br>e</div></span> f": "a & bc 😀é\nd\ne f",
        "<article><script>x='</p>'</script><style>p{}</style><!-- c --><p hidden>no<p>yes<svg><text>no": "yes",
        "<b><main class=with-sidebar><p>a</b><noscript><div>no</div></noscript> b<p>c</main><p>no": "a b\nc",
        "<article>" + "<div>" * 3000 + "deep": "deep",
        "<article>" + "<p>many" * 20_000: "\n".join(["many"] * 20_000),
        "<main><ul><li>one<ul><li>two</ul><li>three</ul><p>See <a href=x>this</a>.": "one\ntwo\nthree\nSee this.",
        "<article><p>a</br>b</p>c</p>d": "a\nb\nc\nd",
        "<article class='post has-comments category-social'><p>yes<div class=adslot>no</div></article><p>no": "yes",
        "<div class=with-sidebar><article><p>yes</article><aside><p>no</aside></div><p>no": "yes",
        "<form><div class=menu><a href=/>no</a></div><main><p>yes</main></form>": "yes",
        "<form><p>Sign up to hear from us every week.</form><div class=comment><div class=text><p>First!": "",
    }
    assert run_extraction(spark, cases) == list(cases.values())


def test_only_never_visible_content_is_treated_as_hidden(spark):
    cases = {
        f'<body style="display:none"><article>{STORY}': STORY_TEXT,
        f"<html hidden><article>{STORY}": STORY_TEXT,
        f'<div style="-webkit-backface-visibility: hidden; --menu-display: none"><article>{STORY}': STORY_TEXT,
        f'<article style="display: none; display: block">{STORY}': STORY_TEXT,
        f"<article>{STORY}<section hidden=until-found><p>{OTHER}": f"{STORY_TEXT}\n{OTHER}",
        f'<article>{STORY}<p style="color:red;DISPLAY : None !important">no<p style="visibility:hidden">no': STORY_TEXT,
        f"<article>{STORY}<noframes>no</noframes><noembed>no</noembed><datalist><option>no</datalist>": STORY_TEXT,
        "<article><p>It is <math><mi>x</mi><annotation>{x}</annotation></math>.": "It is x.",
        f"\ufeff<!doctype html>{STORY}": STORY_TEXT,
    }
    assert run_extraction(spark, cases) == list(cases.values())


def test_implicit_element_closing_matches_browser_behaviour(spark):
    cases = {
        f'<article><svg><path d="M0 0">{STORY}': STORY_TEXT,
        f"<article>{STORY}<svg><foreignObject><p>no</p></foreignObject><text>no</svg>": STORY_TEXT,
        f"<button>Menu<button>Search</button><article>{STORY}": STORY_TEXT,
        f"<select><option>a<select><option>b</select><article>{STORY}": STORY_TEXT,
        f"<article><h1>Title</h2>{FIRST}<p>{SECOND}": STORY_TEXT,
        f"<article>{STORY}<table><thead hidden><tr><th>no<tbody><tr><td>{OTHER}": f"{STORY_TEXT}\n{OTHER}",
        f'<article><script><!-- write("<script>a()</script>"); b() //--></script>{STORY}': STORY_TEXT,
        f'<article><script><!-- a()</script><script><!--> "<script>"</script>{STORY}': STORY_TEXT,
    }
    assert run_extraction(spark, cases) == list(cases.values())


def test_unclosed_inline_element_does_not_wrap_following_blocks():
    list_html = f"<ul><li>{FIRST}<li>{OTHER}</ul>"
    text_with_list = f"{STORY_TEXT}\n{FIRST}\n{OTHER}"
    cases = {
        f"<a href=/>Home<article>{STORY}{list_html}": text_with_list,
        f"<a href=/><img src=logo><b>Home<article>{STORY}{list_html}<p>See <a href=x>this</a>.": f"{text_with_list}\nSee this.",
        f"<article>{STORY}<a href=/><img src=x>{list_html}<a href=/><img src=y></a></article>": text_with_list,
        f"<article>{STORY}<span class=share>Share<p>{FIRST}<p>{OTHER}</article>": text_with_list,
        f"<article>{STORY}<ins class=adsbygoogle><noscript><div>no</div></noscript>{list_html}": text_with_list,
        f"<button><span>Menu<article>{STORY}{list_html}": text_with_list,
        f"<article>{STORY}<span hidden>{list_html}": STORY_TEXT,
    }
    assert (
        extract_texts_locally(cases)
        == [text for page in cases for text in extract_texts_locally([page])]
        == list(cases.values())
    )


def test_inline_element_wraps_only_blocks_before_its_end_tag():
    list_html = f"<ul><li>{FIRST}<li>{OTHER}</ul>"
    text_with_list = f"{STORY_TEXT}\n{FIRST}\n{OTHER}"
    cases = {
        f"<article>{STORY}<a href=/>{list_html}</a>": STORY_TEXT,
        f"<article>{STORY}<span class=advert><p>{OTHER}</p></span>{list_html}": text_with_list,
        f"<article>{STORY}<span class=advert><p>{OTHER}</span></p>{list_html}": text_with_list,
        f"<article>{STORY}<span class=advert><p>{OTHER}</span>{list_html}": text_with_list,
    }
    assert extract_texts_locally(cases) == list(cases.values())
    forest = Forest(["<a href=/><h2>linked</a></h2><p>plain"])
    assert forest.link_chars[forest.runs].tolist() == [6, 0]


@pytest.mark.parametrize("tag", ["iframe", "noembed", "noframes", "noscript"])
def test_malformed_fallback_content_ends_with_its_element(tag):
    prefixes = [
        f"<{tag}><!-- no</{tag}>",
        f"<{tag}><a b='no</{tag}>",
        f"<{tag}/>",
        f"<div><{tag}>no</div>",
    ]
    pages = [f"<article>{prefix}{STORY}<{tag}>no</{tag}>" for prefix in prefixes]
    assert extract_texts_locally(pages) == [STORY_TEXT] * len(pages)


@pytest.mark.parametrize("tag", ["script", "style"])
def test_excludes_code_after_self_closing_script_or_style_tag(tag):
    pages = [
        f"<article>{STORY}<{tag}/>no()</{tag}>",
        f"<article><{tag}/>{STORY}<{tag}>no()</{tag}>",
    ]
    assert extract_texts_locally(pages) == [STORY_TEXT] * 2


def test_repairs_unclosed_elements_in_linear_time():
    start_time = time.thread_time()
    forest = Forest(["<span class=share><a href=/><p>kept</p>" * 20_000])
    assert time.thread_time() - start_time < 5
    assert (
        forest.texts == ["kept"] * 20_000
        and forest.depth.max() == 2
        and not forest.link_chars.any()
    )


def test_missing_inline_end_tag_does_not_change_extracted_text():
    page = (
        "<a href=/><img src=logo></a><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
        "<button><span>Search</span></button><article><h1>Title</h1><span class=share><b>Share</b></span>"
        f"<p>{FIRST}</p><ins class=adsbygoogle></ins><a href=/c><img src=c></a><ul><li>{SECOND}<li>{OTHER}</ul>"
        "</article><footer><a href=/d>Imprint</a></footer>"
    )
    malformed_pages = [
        page[: tag.start()] + page[tag.end() :]
        for tag in re.finditer("</(a|b|button|ins|span)>", page)
    ]
    assert len(malformed_pages) == 10 and set(
        extract_texts_locally([page, *malformed_pages])
    ) == {f"{STORY_TEXT}\n{OTHER}"}


def test_fuzzed_markup_yields_valid_trees_with_each_word_once():
    rng = random.Random(0)
    tags = "a span b p div li ul h1 h2 table tr td article body pre".split()

    def make_fragment(index):
        tag = rng.choice(tags)
        suffix = rng.choice(["", " class=share", " href=x", "/"])
        return rng.choice([f"<{tag}{suffix}>", f"</{tag}>", f" w{index} "])

    pages = [
        "".join(map(make_fragment, range(rng.randint(0, 60)))) for _ in range(1000)
    ]
    forest = Forest(pages)
    child = np.flatnonzero(forest.parent >= 0)
    parent = forest.parent[child]
    assert ((parent < child) & (forest.end[child] <= forest.end[parent])).all()
    assert (forest.depth[child] == forest.depth[parent] + 1).all()
    texts = forest.joined(np.ones(len(forest.kind), bool))
    assert [text.split() for text in texts] == [
        re.findall(r"w\d+", page) for page in pages
    ]


def test_body_in_separate_container_is_extracted_with_title_and_lead(spark):
    lead = f"<div><div class=a><h1>Title</h1><p>{FIRST}</div><div class=ad>Buy</div>"
    body = f"<p>{SECOND}<p>{OTHER}"
    cases = {
        f"{lead}<div class=b>{body}</div><div class=c><p>Imprint": f"{STORY_TEXT}\n{OTHER}",
        f"{lead}<div class=comments>{body}": f"Title\n{FIRST}",
        f"{lead}<div class=b><h3>Your views</h3>{body}": f"Title\n{FIRST}",
    }
    assert run_extraction(spark, cases) == list(cases.values())


def test_tokenizer_separates_tags_attributes_and_text():
    page = """<!doctype html><A HREF=/ title='a>b' title=c hidden>1 < 2<br/><script>"</p>"</script ><![odd]></a><b x"""
    assert list(tokenize_html(page)) == [
        (START, "a", {"href": "/", "title": "a>b", "hidden": ""}),
        (DATA, "1 < 2", None),
        *[
            (START, "br", {}),
            (END, "br", None),
            (START, "script", {}),
            (END, "script", None),
            (END, "a", None),
        ],
    ]


def test_character_references_may_have_any_number_of_digits():
    assert list(tokenize_html(f"&#{'0' * 5000}65;&#{'9' * 5000};&#0;")) == [
        (DATA, "A\ufffd\ufffd", None)
    ]


@pytest.mark.parametrize(
    "opening",
    [
        "<a ",
        "<!--",
        "</",
        "<a b='",
        "<![",
        "<?",
        "<script>",
        "<script><!--",
        "<a b = / ",
    ],
)
def test_repeated_unterminated_markup_parses_within_time_limit(opening):
    start_time = time.thread_time()
    assert Forest(["<p>kept" + opening * 100_000]).texts[-1] == "kept"
    assert time.thread_time() - start_time < 2


def test_handles_null_rows_duplicate_rows_and_empty_input(spark):
    rows = [(None, None, None), *[(1, "u", "<main>é😀</main>")] * 2]
    pages = frame(spark, rows, SCHEMA)
    result = extract_main_text(pages, fit_on_sites(pages))
    assert to_multiset(result) == to_multiset(
        [(None, None, "", 0), (1, "u", "é😀", 2), (1, "u", "é😀", 2)]
    )
    empty_df = frame(spark, [], SCHEMA)
    assert fit_on_sites(empty_df) is PRIOR_MODEL
    assert extract_main_text(empty_df, PRIOR_MODEL).count() == 0
