"""Made-up labelled pages that train the main-text extractor.

An element with `data-main` holds main text, with everything inside it except
elements with `data-other`. The attributes serve as labels only.
"""

PAGES = [
    """<html><head><title>Harbour bridge opens</title><style>p{margin:0}</style></head><body>
    <header class="site-header"><h1>The Daily Ledger</h1><p>News since 1901, every day of the week.</p></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Weather</a></li></ul></nav>
    <div class="ad">Buy one sofa, get one free. Offer ends on Sunday.</div>
    <article data-main><h1>Harbour bridge opens</h1><p>The new bridge opened on Monday after three years of work.</p>
    <p>Rain.</p><p>Engineers tested it with forty lorries, and <b>nothing moved.</b></p><ul><li>Length: 300 metres.</li><li>Cost: 20 million.</li></ul>
    <div class="ad" data-other>Cheap flights to the coast, from nine pounds.</div><p>Buses cross from next week.</p></article>
    <aside class="sidebar"><h2>Most read</h2><ul><li><a href="/1">Ten soups for winter</a></li><li>Cats of the town hall, in pictures.</li></ul></aside>
    <footer>&copy; The Daily Ledger. All rights reserved.</footer></body></html>""",
    """<body><div id="menu"><a href="/">Start</a><a href="/x">Archive</a></div><div class="cookie notice">We use cookies. Please accept them to go on.</div>
    <div class="content" data-main><h2>Growing beans</h2><p>Sow the beans in May, when the soil is warm.<p>Water them often.<br>Pick them young.
    <blockquote>Beans want company, my aunt used to say.</blockquote><pre>rows: 4</pre></div>
    <div class="comments"><h3>Comments</h3><p>Great advice, my beans are huge now!</p><p>Mine all died. What did I do wrong?</p></div>
    <form><label>Your name</label><p>Leave a comment below.</p><button>Send</button></form><div id="footer">Contact us. Imprint.</div></body>""",
    """<body><nav><a href="/">Home</a><a href="/de">Deutsch</a></nav><main data-main><h1>Visiting hours</h1><p>The ward is open from two to five.</p>
    <table><tr><th>Day</th><th>Hours</th></tr><tr><td>Monday</td><td>Two to five</td></tr></table><p>Please wash your hands.</p></main>
    <div class="related-links"><p>See also: parking, maps and the cafe.</p></div><footer><p>Hospital trust, registered charity.</p></footer></body>""",
    """<body><div class="banner">Summer sale! Everything must go.</div><div class="post" data-main><h1>A walk along the river</h1><p>We left early and followed the river north.</p>
    <p>Herons.</p><p>At noon we ate bread and cheese under the old mill, and then it began to rain.</p></div>
    <div class="newsletter"><p>Sign up for our letter and never miss a walk.</p></div><section id="comments"><p>Lovely pictures, thank you.</p></section></body>""",
    """<body><p data-main>A page without any structure still has its text.</p><p data-main>It has two paragraphs of plain prose, and nothing else to read.</p></body>""",
    """<body><ul class="menu"><li>Home</li><li>Shop</li></ul><h1 data-main>Minutes of the meeting</h1><p data-main>The chair opened the meeting at seven and thanked the members for coming.</p>
    <p data-main>The roof will be mended in spring.</p><div class="advert">New roofs at half price. Call today.</div><div class="footer">Village hall committee.</div></body>""",
    """<body><header><p>Menu and search</p></header><aside><p>Our sponsor bakes bread every morning.</p></aside><article data-main><h1>Small print</h1><p>Yes.</p><p>No.</p>
    <p>The clerk read the rules aloud, one after another, until everybody had left the room.</p><figure><figcaption>The clerk in 1931.</figcaption></figure>
    <footer data-other>Filed under history.</footer></article><div class="popup notice">Subscribe to read more. It takes a minute.</div></body>""",
]
