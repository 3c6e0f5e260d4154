import time

from corpusflow.llm.main_text import main_text

# An invented page; its parts stand where the tests need them.
SENTENCE = "Some long sentence of the article that goes on for a while."
PAGE = "<html><body><nav>Menu</nav><article>" + f"<p>{SENTENCE}</p>" * 5 + "%s</article><footer>End</footer></body></html>"


def added(part):
    return main_text(PAGE % part).split("\n")[5:]


def test_named_inline_elements_stay_in_their_line():
    assert added("<p>Type <span class='search'>TERM</span> <a id=menu href=x>here</a>.</p>") == ["Type TERM here."]


def test_captions_and_code_of_figures_stay():
    assert added("<figure><img src=x><figcaption>A caption.</figcaption></figure><figure><pre>run()</pre></figure>") == ["A caption.", "run()"]


def test_named_paragraphs_of_the_article_stay():
    assert added("<p class='related'>Related work.</p><div class='related'><p>Other stories</p></div>") == ["Related work."]


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert main_text("<p>text " + "<a " * 50_000).startswith("text <a <a")
    assert main_text("<p>text <!-- " + "<a " * 50_000) == "text"
    assert time.process_time() - start < 2
