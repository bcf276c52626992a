"""HTML cascade on made-up pages."""

from newslens.functions.html_text import extract

LONG = "This paragraph is certainly longer than forty characters in total."


def test_article_first():
    html = "<html><head><title> T </title></head><body><main>m</main><article>a  &amp;\n b</article></body>"
    assert extract(html) == ("T", "a & b")


def test_class_then_main():
    html = '<body><div class="X Story-Body y">s <b>t</b></div><main>m</main></body>'
    assert extract(html) == ("", "s t")
    assert extract("<body><main> m  n </main></body>") == ("", "m n")


def test_paragraphs_then_body():
    html = f"<body><p>short</p><p> {LONG} </p><p>{LONG}</p></body>"
    assert extract(html) == ("", LONG + "\n\n" + LONG)
    assert extract("<body>plain <script>x=1</script> text<br> more") == ("", "plain x=1 text more")


def test_cut_off_page():
    assert extract("<html><title>cut</title><body><article>partial te") == ("cut", "partial te")
