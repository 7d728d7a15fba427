"""Labelled URLs from which the URL filter learns.  All of them are made up.

Both lists use the same endings of hosts and the same kinds of paths, so that
names tell them apart.
"""

# Gambling, pills, adult sites, advertising, link farms, piracy and scams.
UNWANTED = """
https://www.best-casino.example.com/en/4410.html
http://royal-casino.example.net/en/8120
https://casino-live.example.org/de/771/
http://m.mega-casino.example.net/en/3391?ref=x
https://poker-bets.example.com/fr/2210
http://bet-tips.example.org/en/5512
https://sport-bets.example.net/es/6612.html
http://www.betting-win.example.com/en/1182
https://lucky-slots.example.org/en/9921#top
http://free-spins.example.net/en/7740
https://win-big.example.com/de/8834.html
http://win-lottery.example.org/en/331
http://cheap-meds.example.com/en/2291
https://www.pills-online.example.net/en/5580/
http://discount-pills.example.org/fr/3310.html
https://cheap-pharmacy.example.com/en/1172
http://cheap-replica.example.net/de/4471
https://diet-pills.example.org/en/7714
http://adult-video.example.com/en/8812
https://www.adult-chat.example.net/es/991
http://xxx-cams.example.org/en/3320
https://adult-dating.example.com/en/5520?page=2
http://sexy-singles.example.net/fr/88
https://ads-click.example.org/en/2231.html
http://track-ads.example.com/en/9172
https://ads-server.example.net/de/12
http://popup-ads.example.org/en/4451
https://m.click-track.example.com/en/6610
http://track-pixel.example.net/es/7118
https://spam-links.example.org/en/19
http://link-farm.example.com/en/5003
https://www.seo-spam.example.net/fr/2217.html
http://content-farm.example.org/en/7781
https://cheap-links.example.com/de/3104
http://free-prizes.example.net/en/6409
https://free-gifts.example.org/en/1290/
http://get-rich.example.com/en/8056
https://fast-loans.example.net/en/4127
http://payday-loans.example.org/es/5918
https://crypto-double.example.com/en/9345
https://free-movies.example.net/fr/6021
http://cracked-games.example.org/en/2874.html
https://warez-crack.example.com/en/1465
http://verify-login.example.net/de/7230
""".split()

# News, shops, schools, offices, blogs, forums, documentation and clubs, in several languages.
ORDINARY = """
https://www.daily-news.example.com/en/2024.html
http://northernherald.example.net/en/8812
https://thetimes.example.org/de/5520/
http://www.evening-post.example.com/en/771?ref=x
https://weather.example.net/fr/4410
http://blog.mountainhiking.example.org/en/3391
https://blog.thereading.example.com/es/1212.html
http://www.gardening.example.net/en/5512
https://cooking.example.org/en/9921#top
http://kitchenstories.example.com/en/331
https://m.travel-notes.example.net/de/8120.html
http://www.railwayhistory.example.org/en/2210
https://programming.example.com/en/7740
http://linuxusers.example.net/en/9172/
https://openmaps.example.org/fr/6612.html
http://www.mathematics.example.com/en/1182
https://university.example.net/de/5580
http://physics.example.org/en/7714
https://www.city-hall.example.com/en/88
http://health.example.net/es/991
https://hospital.example.org/en/3320
http://museum.example.com/en/4451?page=2
https://www.theatre.example.net/fr/12
http://orchestra.example.org/en/2231.html
https://photography.example.com/en/19
http://www.bookshop.example.net/de/2291
https://furniture.example.org/en/6610
http://shoes.example.com/en/7118
https://bicycles.example.net/es/5003
http://carpenter.example.org/en/2217
https://nordsee-zeitung.example.com/de/4471
http://www.stadtbibliothek.example.net/de/8834.html
https://schule.example.org/de/7781
http://blog.wanderwege.example.com/de/1172
http://www.lejournal.example.net/fr/3310
https://recettes.example.org/fr/3104.html
http://mairie.example.com/fr/6409
http://www.elperiodico.example.net/es/1290/
https://cocina.example.org/es/8056
http://ayuntamiento.example.com/es/4127
http://www.chess-club.example.net/en/5918
https://astronomy.example.org/en/9345
http://birds.example.com/en/6021?utm_source=feed
https://www.sailing.example.net/en/2874#top
http://m.thehistorian.example.org/en/1465
https://languageschool.example.com/en/7230
http://opendata.example.net/en/5077
https://farming.example.org/en/3648.html
http://engineering.example.com/en/9012
https://economics.example.net/en/6783
http://www.insurance.example.org/en/1534
https://parish.example.com/en/8295
http://podcast.example.net/en/4906
https://architects.example.org/en/2367
http://veterinary.example.com/en/7458
https://music-lessons.example.net/en/3189
https://www.internet.example.org/en/5640/
http://tonight.example.com/en/9871
""".split()
