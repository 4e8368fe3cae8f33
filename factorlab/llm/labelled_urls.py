"""A starter table of labelled URLs for the URL filter.

Wanted URLs are pages of well-known public sites. The unwanted ones are made up, in the manner of
gambling, pill, adult, loan, counterfeit, piracy, phishing and tracking sites. A team with labels of its own should pass those instead.
"""

WANTED = """
https://en.wikipedia.org/wiki/Photosynthesis
https://de.wikipedia.org/wiki/Alexander_von_Humboldt
https://www.britannica.com/science/plate-tectonics
https://www.nature.com/articles/d41586-020-00502-w
https://arxiv.org/abs/1706.03762
https://www.nasa.gov/missions/artemis
https://www.nationalgeographic.com/animals/mammals/facts/red-fox
https://www.theguardian.com/environment/2021/jun/04/rewilding-rivers
https://www.nytimes.com/2019/05/12/travel/lisbon-portugal.html
https://www.reuters.com/world/europe/
https://www.lemonde.fr/planete/article/2020/02/11/le-climat
https://www.spiegel.de/wissenschaft/natur/
https://elpais.com/cultura/2022-03-01/el-museo-del-prado.html
https://www.npr.org/sections/health-shots/
https://www.smithsonianmag.com/history/ancient-rome-roads/
https://stackoverflow.com/questions/11227809/why-is-processing-a-sorted-array-faster
https://docs.python.org/3/library/itertools.html
https://developer.mozilla.org/en-US/docs/Web/HTML/Element/table
https://www.postgresql.org/docs/current/indexes.html
https://spark.apache.org/docs/latest/sql-programming-guide.html
https://gitlab.com/explore/projects
https://www.kernel.org/doc/html/latest/
https://www.gnu.org/software/bash/manual/
https://www.rust-lang.org/learn
https://web.mit.edu/physics/research/
https://www.stanford.edu/academics/
https://www.ox.ac.uk/admissions/undergraduate
https://ocw.mit.edu/courses/mathematics/
https://www.khanacademy.org/math/algebra
https://www.coursera.org/learn/machine-learning
https://www.gutenberg.org/ebooks/1342
https://archive.org/details/texts
https://www.loc.gov/collections/maps/
https://www.bl.uk/collection-items/magna-carta
https://www.metmuseum.org/art/collection/search/436535
https://www.louvre.fr/en/explore
https://www.who.int/news-room/fact-sheets/detail/malaria
https://www.cdc.gov/flu/about/index.html
https://www.mayoclinic.org/diseases-conditions/migraine/symptoms-causes
https://medlineplus.gov/vitamins.html
https://www.un.org/en/about-us/history-of-the-un
https://europa.eu/european-union/index_en
https://www.usgs.gov/programs/earthquake-hazards
https://www.noaa.gov/weather
https://www.metoffice.gov.uk/weather/forecast
https://www.bundestag.de/parlament/geschichte
https://www.service-public.fr/particuliers/vosdroits
https://www.seriouseats.com/easy-tomato-soup-recipe
https://www.kingarthurbaking.com/recipes/rye-bread-recipe
https://www.allrecipes.com/recipe/16354/easy-meatloaf/
https://www.rhs.org.uk/plants/lavender/growing-guide
https://www.gardenersworld.com/how-to/grow-plants/roses/
https://www.lonelyplanet.com/japan/kyoto
https://www.nps.gov/yell/planyourvisit/index.htm
https://www.imdb.com/title/tt0050083/
https://www.goodreads.com/book/show/5107
https://www.ikea.com/us/en/cat/bookcases-10382/
https://www.bosch.com/stories/
https://www.economist.com/finance-and-economics/
https://www.weforum.org/agenda/2020/01/trees/
https://www.scientificamerican.com/article/how-do-birds-navigate/
https://phys.org/news/2021-03-quantum.html
https://www.esa.int/Science_Exploration/Space_Science
https://plato.stanford.edu/entries/kant/
https://www.poetryfoundation.org/poems/44272/the-road-not-taken
https://www.chess.com/terms/sicilian-defense
https://www.fifa.com/tournaments/mens/worldcup
https://www.olympics.com/en/athletes/
https://www.redcross.org/get-help.html
https://www.bahn.de/service/fahrplaene
https://www.transportforlondon.gov.uk/maps/tube
https://openlibrary.org/authors/OL23919A
https://www.instructables.com/Wooden-Bird-House/
https://wordpress.org/support/article/pages/
https://medium.com/@writer/notes-on-teaching-children-to-read
https://localhistory.blogspot.com/2012/08/old-mill-by-the-river.html
https://www.zeit.de/kultur/literatur/index
https://www.rtve.es/noticias/ciencia/
https://www.cnrs.fr/fr/la-recherche
https://www.csic.es/es/investigacion
""".split()

UNWANTED = """
http://royal-vegas-casino777.com/signup-bonus
http://www.luckyslots-online.net/free-spins
https://bet365x-mirror.xyz/sports/betting-odds
http://pokerjackpot-win.info/no-deposit-bonus.html
https://mega-roulette.top/play-now/
http://blackjack-real-money.biz/casino/en
https://sportsbetting-tips.click/sure-win
http://slot-gacor-maxwin.site/daftar
https://onlinecasino-bonuscode.org/review/best-casino
http://buy-viagra-noprescription.com/order
http://www.cialis-generic-discount.net/buy-online
https://rx-pharmacy-cheapmeds.org/tramadol
http://dietpills-miracle.info/lose-weight-fast
https://order-xanax-overnight.top/checkout
http://canadian-pharmacy24h.biz/viagra-100mg
https://keto-slimming-pills.click/free-trial
http://male-enhancement-rx.xyz/buy/
http://steroids-for-sale.site/shop/anabolic
http://xxx-hotvideos.com/free-porn/
http://www.sexcam-live.net/girls/nude
https://adultdating-hookup.org/singles-near-you
http://pornstream-hd.xyz/watch/milf
https://escort-girls-vip.info/city/
http://nude-webcam-chat.top/sexy
https://hotsexygirls.click/xxx/gallery
http://free-adult-movies.biz/porn/video
http://hookup-tonight.site/sex-dating
http://payday-loans-instant.com/apply-now
http://www.fastcash-nocredit.net/loan
https://quick-loan-approval.org/bad-credit-loans
http://get-rich-quick-money.info/earn-from-home
https://bitcoin-doubler-invest.xyz/profit
http://crypto-giveaway-elon.top/claim
https://forex-signals-profit.click/guaranteed-income
http://earn-money-online-fast.biz/join
http://cheap-credit-repair.site/offer
http://replica-rolex-watches.com/cheap-sale
http://www.fake-handbags-outlet.net/louis-vuitton-replica
https://cheap-nike-outlet.org/discount-80-off
http://designer-replicas.info/gucci-sale
https://discount-raybans-sale.xyz/buy-cheap
http://wholesale-jerseys-cheap.top/nfl
https://buy-fake-diploma.click/order
http://free-iphone-winner.com/claim-prize
http://www.you-won-giftcard.net/survey/claim
https://prize-claim-lottery.org/winner
http://congratulations-winner.info/free-gift
https://spin-and-win-prizes.xyz/reward
http://download-crack-keygen.com/photoshop-crack
http://www.warez-torrents.net/full-version-crack
https://free-movies-123stream.org/watch-online-free
http://serial-keygen-free.info/windows-activator
https://torrent-pirate-proxy.xyz/download
http://mp3-free-download.top/album-zip
https://hacked-apk-mod.click/unlimited-coins
http://game-cheats-hack.site/free-generator
http://paypal-account-verify.com/login/secure-update
http://secure-login-bank-update.net/account/verify
https://appleid-locked-support.org/signin/verify
http://microsoft-alert-virus.info/call-now
https://netflix-billing-update.xyz/login.php
http://verify-your-wallet.top/metamask/seed
https://amazon-refund-center.click/account/confirm
http://ads.clicktracker-media.com/redirect
http://www.popunder-adserver.net/banner/click
https://track.affiliate-offers.org/click.php
http://adclick-redirect.info/aff/offer
https://pixel.ad-tracking.xyz/imp
http://push-notification-ads.top/landing
http://seo-backlinks-buy.com/cheap-backlinks
http://www.linkexchange-directory.net/add-url
https://buy-followers-likes.org/instagram-followers
http://article-spinner-seo.info/spam-comments
https://guest-post-links.xyz/buy-links
http://cheap-web-traffic.top/buy-traffic
https://bulk-email-lists.click/buy-leads
http://best-vpn-coupon-deals.biz/promo-code
http://essay-writing-cheap.site/order-now
http://psychic-love-spells.com/call-now
""".split()
