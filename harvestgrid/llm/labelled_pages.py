"""Small invented pages whose blocks are labelled, to train the block classifier.

``data-label`` on an element labels all text blocks in it: ``text`` for the
article, ``frame`` for everything around it. The pages cover semantic markup,
markup that only class names explain, and markup without any hint.
"""

_LONG = ("The river had risen through the night, and by morning the lower fields lay under a sheet of brown water "
         "that reached as far as the old mill.")
_MORE = ("Farmers who had moved their cattle two days earlier were glad of it, although nobody had expected the bank "
         "to give way at the bend below the church.")
_LINKS = '<li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Sport</a></li><li><a href="/d">About us</a></li>'

PAGES = [
    # semantic elements throughout
    f"""<body><header data-label=frame><p>The Valley Herald</p><p>Independent since 1911, read in every village.</p></header>
    <nav data-label=frame><ul>{_LINKS}</ul></nav>
    <article data-label=text><h1>Flood in the valley</h1><p>{_LONG}</p><p>Then it rained.</p><p>{_MORE}</p>
    <p>See the <a href="/map">map of the flood</a>.</p></article>
    <aside data-label=frame><p>{_MORE}</p><p>Subscribe now.</p></aside>
    <footer data-label=frame><p>Copyright The Valley Herald. All rights reserved.</p></footer></body>""",
    # named containers, reader comments inside the article element
    f"""<body><div id=header data-label=frame>Garden Notes</div><div class="top-menu" data-label=frame><ul>{_LINKS}</ul></div>
    <div class="cookie-notice" data-label=frame><p>We use cookies to learn how visitors move through our pages and to show
    them what they may like. You can change this at any time.</p><button>Accept</button></div>
    <div class="post-content" data-label=text><h1>Pruning roses</h1><p>{_LONG}</p><ul><li>Sharp shears</li><li>Gloves</li></ul><p>{_MORE}</p></div>
    <div id="comments" data-label=frame><h3>2 comments</h3><p>{_LONG}</p><p>I did this last year and it worked.</p></div>
    <div class="sidebar" data-label=frame><h4>Popular</h4><p><a href="/x">Ten herbs for a shady wall</a></p><p>{_MORE}</p></div></body>""",
    f"""<main data-label=text><article><header><h1>A short note</h1></header><p>Yes.</p><p>{_MORE}</p><blockquote>Wait and see.</blockquote>
    <section class=comments data-label=frame><p>Great read!</p><p>{_LONG}</p></section></article></main>
    <form class=newsletter data-label=frame><p>Get the best stories every Friday in your inbox.</p></form>""",
    # no hint at all: only words and links tell
    f"""<table><tr><td data-label=frame><a href="/1">Home</a></td><td data-label=frame><a href="/2">Archive of past issues</a></td><td data-label=frame><a href="/3">Contact</a></td></tr>
    <tr><td data-label=text><p>{_LONG}</p><p>{_MORE}</p><p>{_LONG} {_MORE}</p></td></tr>
    <tr><td data-label=frame><a href="/4">Imprint</a></td><td data-label=frame><a href="/5">Terms of use</a></td><td data-label=frame>Copyright 2004</td></tr></table>""",
    f"""<div data-label=frame><a href="/1">News</a> | <a href="/2">Weather</a> | <a href="/3">Traffic</a></div>
    <div data-label=text><h2>The mill at the bend</h2><p>{_MORE}</p><p>It stood for two hundred years.</p><p>{_LONG}</p></div>
    <div data-label=frame><p><a href="/4">Older: the bridge is closed</a></p><p><a href="/5">Newer: the bridge is open again</a></p></div>
    <div data-label=frame>Page 3</div>""",
    f"""<div data-label=frame>Menu</div><div data-label=frame><ul>{_LINKS}</ul></div>
    <p data-label=text>{_LONG}</p><p data-label=text>{_MORE} <a href="/s">Source</a></p><p data-label=text>{_LONG}</p>
    <div data-label=frame><ul>{_LINKS}</ul></div><div data-label=frame>Printed on recycled paper</div>""",
    # an advert between two parts of an article; a sponsor's long text
    f"""<div class="story"><p data-label=text>{_LONG}</p><div class="ad" data-label=frame>Boots for every weather.</div><p data-label=text>{_MORE}</p>
    <p data-label=text>So it went.</p><div class="share social" data-label=frame>Share this</div></div>
    <div class="sponsored" data-label=frame><p>{_MORE}</p></div><div role=navigation data-label=frame><a href="/n">Next</a></div>""",
    f"""<article data-label=text><h1>News</h1><p>One.</p><p>Two words.</p><p><a href="/r">The whole report</a></p><p>Three short words.</p></article>
    <footer data-label=frame>Made in the valley. {_LONG}</footer>""",
    # more without hints: long link titles next to long text, short paragraphs that end or interrupt the article
    f"""<div data-label=frame><a href="/1">Council votes on the new bridge tonight</a></div><div data-label=frame><a href="/2">Ten herbs for a shady wall</a></div>
    <div data-label=text><p>{_LONG}</p><p>Nobody was hurt, the council said.</p><p>{_MORE}</p><p>The road stays closed until Monday.</p></div>
    <div data-label=frame><a href="/3">What the flood means for the harvest</a></div><div data-label=frame><a href="/4">All stories about the river</a></div>""",
    f"""<td data-label=frame><a href="/1">Letters to the editor from last week</a></td>
    <td data-label=text><p>{_MORE}</p><p>He shook his head and went inside.</p></td>
    <td data-label=frame><a href="/2">More from this author and his friends</a></td><td data-label=frame><a href="/3">Back to the list of all letters</a></td>""",
    f"""<div data-label=frame><a href="/1">Recipes</a></div><div data-label=frame><a href="/2">Recipes with apples and pears for autumn</a></div>
    <div data-label=text>{_LONG}</div><div data-label=text>Let it rest for an hour before you cut it.</div><div data-label=text>{_LONG} {_MORE}</div>
    <div data-label=text>Serve it warm, with cream if you like.</div><div data-label=frame><a href="/3">Print this recipe or send it to a friend</a></div>""",
    # lines of one length, without links: text beside long paragraphs, frame beside links
    f"""<div data-label=frame>Most read in the valley this week</div><div data-label=frame><a href="/1">The bridge is closed again</a></div>
    <div data-label=frame><a href="/2">Ten herbs for a shady wall</a></div><div data-label=text>{_LONG}</div><div data-label=text>It was late when the water fell.</div><div data-label=text>Nobody spoke for a while.</div><div data-label=text>Then the bells rang.</div>
    <div data-label=text>{_MORE}</div><div data-label=frame><a href="/3">Go back to the front page of today</a></div><div data-label=frame>All rights stay with the authors</div>
    <div data-label=frame><a href="/4">Who we are and where to find us</a></div>""",
    f"""<div data-label=frame><a href="/1">All pages of the paper at a glance</a></div><div data-label=frame>You are reading the evening edition</div><div data-label=frame><a href="/2">Change to the morning edition</a></div>
    <p data-label=text>{_MORE}</p><p data-label=text>The mayor would not say more.</p><p data-label=text>Nor would the council.</p><p data-label=text>The meeting was over by noon.</p><p data-label=text>{_LONG} {_MORE}</p><p data-label=text>The repairs begin in May.</p>
    <p data-label=text>{_LONG}</p><div data-label=frame><a href="/3">Letters that reached us in the last week</a></div><div data-label=frame>Found a mistake? Please tell us</div><div data-label=frame><a href="/4">Write a letter to the editor</a></div>""",
    f"""<td data-label=frame><a href="/1">Recipes for every day of the year</a></td><td data-label=frame>Cooked and tested in our kitchen</td><td data-label=frame><a href="/2">Forty soups for cold days</a></td>
    <td data-label=text>{_LONG}</td><td data-label=text>Add the salt last.</td><td data-label=text>Stir.</td><td data-label=text>Let it stand for a while.</td><td data-label=text>{_MORE}</td><td data-label=frame><a href="/3">More soups that keep you warm</a></td>
    <td data-label=frame>Share it with your friends</td><td data-label=frame><a href="/4">Order the book by post</a></td>""",
    # a word or two alone is no article
    "<p data-label=frame>Loading</p>", "<div data-label=frame>Not found</div>", "<p data-label=frame>...</p>",
    # pages that start or end with the article; an article that ends in a list of sources
    f"""<article data-label=text><h1>The bridge</h1><p>{_LONG}</p><p>It opens in May.</p></article>""",
    f"""<article data-label=text><p>{_MORE}</p><h2>Sources</h2><ul><li><a href="/1">Report of the water board</a></li>
    <li><a href="/2">Minutes of the council</a></li><li><a href="/3">Map of the valley</a></li></ul></article>""",
    f"""<p data-label=text>{_LONG}</p><p data-label=text>{_MORE}</p><p data-label=text>We shall see.</p>""",
    f"""<h1 data-label=text>Weather</h1><p data-label=text>{_MORE}</p><p data-label=text>Rain again tomorrow.</p>""",
    f"""<article data-label=text><p>One line.</p></article>""",
    f"""<p data-label=text>Just one short line of text.</p>""",
    f"""<article data-label=text><h1>Links</h1><p><a href="/1">The river in old photographs</a></p><p><a href="/2">Its source</a></p></article>
    <ul data-label=frame>{_LINKS}</ul>""",
    # inside an article, blocks of any length and with any share of links are its text
    f"""<article data-label=text><h1>Index</h1>{"".join(f"<p>{' '.join(_LONG.split()[:n])}</p><p>Ah.</p>" for n in (1, 1, 2, 3, 5, 8, 13))}
    {"".join(f"<p><a href=/{n}>{' '.join(_MORE.split()[:n])}</a></p>" for n in (1, 1, 2, 3, 5, 8, 13))}</article>""",
    # wrappers named after what else they hold
    f"""<body><div class="page has-sidebar"><article data-label=text><h1>High water</h1><p>{_LONG}</p><p>Then it rained.</p></article>
    <div class=sidebar data-label=frame><article><h2>Popular</h2><p>{_MORE}</p></article></div></div></body>""",
    f"""<body><form id=form1><div class=menu data-label=frame><ul>{_LINKS}</ul></div><div class="post-content" data-label=text><p>{_MORE}</p>
    <p>We shall see.</p></div><div class=comments data-label=frame><article><p>{_LONG}</p></article></div></form></body>""",
]
