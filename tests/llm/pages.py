"""One article in several hand-written HTML layouts. The article, its readers and their comments are fictional."""

TITLE = "Bridge reopens after a year"
PARAGRAPHS = [
    "The old stone bridge reopened on Monday, a year after the spring flood carried off two of its arches and cut "
    "the village in half. Children crossed first, followed by the baker's van and a brass band.",
    "Nobody had expected it so soon.",
    "Masons reused nine in ten of the original stones, which divers had numbered on the river bed. The rest came "
    "from the quarry that supplied the first builders, opened again for a single summer.",
    "The council now turns to the mill, whose wheel has been lying in a meadow three miles downstream. A decision "
    "is due in the autumn, once the engineers have reported and the money has been counted.",
]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])

_BODY = "".join(f"<p>{text}</p>\n" for text in PARAGRAPHS).replace(
    "the quarry", '<a href="/q">the quarry</a>'
)
_STORY = f"<h1>{TITLE}</h1>{_BODY}"
_LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='#'>{name}</a></li>"
        for name in ("Home", "News", "Sport", "About")
    )
    + "</ul>"
)
_COOKIES = (
    "We use cookies to improve your visit. By going on you agree to our use of them."
)
_ADVERT = "Garden sheds at half price, this week only."
_COMMENT = "I crossed it this morning and must say that it looks better than it ever did. Well done, all of you."
_LEGAL = "&copy; 2020 The Valley Post. All rights reserved."

LAYOUTS = {
    "semantic": f"""<header><h1>The Valley Post</h1><nav>{_LINKS}</nav></header><main><article>{_STORY}</article>
        <section class="comments"><h2>2 comments</h2><article><p>{_COMMENT}</p></article><p>{_COMMENT * 9}</p></section>
        </main><aside><p>{_ADVERT}</p></aside><footer><p>{_LEGAL}</p></footer>""",
    "named divs": f"""<body class="has-sidebar"><div id="cookieBar"><p>{_COOKIES}</p><button>OK</button></div>
        <div class="top-menu">{_LINKS}</div><div class="content-sidebar-wrap"><div id="content">{_STORY}</div>
        <div id="sidebar"><h3>Most read</h3>{_LINKS}</div></div><div class="comment">{_COMMENT}</div>
        <div id="footer">{_LEGAL}</div>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><div class="share-bar">{_LINKS}</div>
        {_BODY.replace("</p>", f'</p><div class="ad-slot"><p>{_ADVERT}</p></div>', 2)}
        <p style="display: none">{_COMMENT}</p><form><p>Get our weekly letter.</p><button>Join</button></form>
        <div id="comments"><p>{_COMMENT}</p></div><footer>{_LEGAL}</footer></article>""",
    "nameless divs": f"""<div class="x1">{_LINKS}</div><div class="x2"><div class="x3">{_STORY}</div>
        <div class="x4"><h3>Your say</h3><div><b>Ann</b><p>{_COMMENT}</p></div><div><b>Bo</b><p>{_COMMENT}</p></div>
        </div></div><div class="x5">{_LEGAL}</div>""",
    "table in a form": f"""<form><table><tr><td>{_LINKS}<td>{_STORY}<td>{_ADVERT}</table></form>
        <center>{_LEGAL}</center>""",
    "bare": _STORY,
    "bare between landmarks": f"<nav>{_LINKS}</nav>{_STORY}<footer>{_LEGAL}</footer>",
}
