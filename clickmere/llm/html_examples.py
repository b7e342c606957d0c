"""A small labelled training set of pages for the default block classifier.

The pages are synthetic. They combine the article, boilerplate and layout templates below, so the
main text is known by construction. For a specific crawl, label a sample of its pages instead.
"""

from random import Random

WORDS = """
    the river town market opened early and traders from both banks brought grain wool salt to
    weigh while children watched boats pass under an old stone bridge in morning light""".split()

# Article fragments as (template, min words, max words). Each {} is filled with random text.
ARTICLE_PARTS = (
    ("<p>{}</p>", 25, 120),
    ("<p>{}</p>", 10, 60),
    ("<p>{}</p>", 1, 9),
    ("<p>{} <a href='/more'>{}</a> {}</p>", 2, 12),
    ("<p>{} <a href='/more'>{}</a></p>", 3, 8),
    ("<h2>{}</h2>", 1, 8),
    ("<ul><li>{}</li></ul>", 1, 15),
    ("<blockquote>{}</blockquote>", 5, 40),
    ("<div>{}</div>", 30, 90),
)
LINK_LIST_TEMPLATE = "<ul>" + "<li><a href='/'>{}</a></li>" * 4 + "</ul>"
# Boilerplate inserted within an article.
INLINE_BOILERPLATE = (
    ("<div class='ad'>{}</div>", 3, 40),
    ("<aside><p>{}</p></aside>", 8, 60),
    ("<div><a href='/1'>{}</a> <a href='/2'>{}</a></div>", 1, 5),
)
# Boilerplate around an article, with and without semantic tags or attribute hints.
PAGE_BOILERPLATE = (
    (f"<nav>{LINK_LIST_TEMPLATE}</nav>", 1, 2),
    (f"<div>{LINK_LIST_TEMPLATE}</div>", 1, 7),
    ("<header><h2>{}</h2><p>{}</p></header>", 2, 10),
    ("<div class='cookie-notice'><p>{}</p></div>", 10, 45),
    ("<div class='sidebar'><h3>{}</h3><p>{}</p></div>", 2, 50),
    ("<form><label>{}</label><p>{}</p></form>", 2, 20),
    ("<section id='comments'><article><p>{}</p></article><p>{}</p></section>", 4, 90),
    ("<footer><p>{}</p></footer>", 4, 40),
    (f"<div><h3>{{}}</h3>{LINK_LIST_TEMPLATE}</div>", 2, 8),
    (
        "<div><a href='/1'>{}</a> | <a href='/2'>{}</a> | <a href='/3'>{}</a></div>",
        1,
        2,
    ),
    ("<div><p>{} <a href='/terms'>{}</a></p></div>", 2, 8),
    ("<div>{}</div>", 2, 20),
    (
        "<div>"
        + "<article><h3><a href='/'>{}</a></h3><p>{}</p></article>" * 3
        + "</div>",
        4,
        8,
    ),
)
TITLES = ("<h1>{}</h1>", "<h1>{}</h1>", "<h1><a href='/here'>{}</a></h1>")
# Page layouts as (template, minimum number of article parts).
LAYOUTS = (
    ("{before}<article>{title}{body}</article>{after}", 1),
    (
        "{before}<main><article><header>{title}</header>{body}</article>{after}</main>",
        1,
    ),
    ("{before}{title}<article><div>{body}</div>{inserts}</article>{after}", 1),
    ("{before}<div class='post'>{title}<div>{body}</div></div>{after}", 1),
    ("{before}<main>{title}{body}</main>{after}", 1),
    ("{before}<div role='main'><header>{title}</header>{body}</div>{after}", 1),
    ("<div>{before}</div><div>{title}{body}</div><div>{after}</div>", 5),
    ("{before}<div>{title}<div>{body}</div></div>{after}", 5),
    (
        "<table><tr><td>{before}</td><td>{title}{body}</td><td>{after}</td></tr></table>",
        5,
    ),
)


def generate_example_pages(count: int = 360, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = Random(seed)

    def fill_template(template: str, min_words: int, max_words: int) -> tuple[str, str]:
        word_counts = [
            rng.randint(min_words, max_words) for _ in range(template.count("{}"))
        ]
        texts = [" ".join(rng.choices(WORDS, k=n_words)) for n_words in word_counts]
        return template.format(*texts), " ".join(texts)

    def make_boilerplate(templates: tuple, max_parts: int) -> str:
        """Generate random boilerplate, uppercased so it never equals a line of the main text."""
        specs = rng.sample(templates, rng.randint(0, max_parts))
        return "".join(fill_template(*spec)[0] for spec in specs).upper()

    def make_page(layout: str, min_parts: int) -> tuple[str, str]:
        title, title_text = fill_template(rng.choice(TITLES), 1, 12)
        specs = rng.choices(ARTICLE_PARTS, k=min_parts + rng.randrange(8))
        parts = [fill_template(*spec) for spec in specs]
        body = "".join(
            markup + make_boilerplate(INLINE_BOILERPLATE, rng.random() < 0.3)
            for markup, _ in parts
        )
        boilerplate = {
            "before": make_boilerplate(PAGE_BOILERPLATE, 4),
            "after": make_boilerplate(PAGE_BOILERPLATE, 4),
        }
        boilerplate["inserts"] = make_boilerplate(INLINE_BOILERPLATE, 3)
        main_text = "\n".join([title_text, *(text for _, text in parts)])
        return layout.format(title=title, body=body, **boilerplate), main_text

    return [make_page(*LAYOUTS[i % len(LAYOUTS)]) for i in range(count)]
