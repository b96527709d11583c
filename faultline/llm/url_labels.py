"""A small labelled table of made-up URLs that the URL filter learns from by default.

Host names pair a word of the site's subject with a neutral one, as real names often do. Both labels share the
neutral words, so what counts is the subject. Half of the paths fit the label, the others are alike for both.
"""

# Subjects of hosts for gambling, pills, adult content, advertising, tracking, spam and fraud.
UNWANTED = """
casino poker slots jackpot bets betting gambling roulette lottery viagra pills pharma steroids adult porn xxx sex
escort cams singles ads adserver banner popup tracking clicks spam malware phishing warez cracked torrent payday loans replica
""".split()

# Subjects of ordinary hosts.
WANTED = """
library museum university science history cooking garden travel weather news journal recipes music theatre school
research archive wiki docs health hospital railway transport mountain river theory matter thread brother thesis anthem
ethics method north south leather feather author harvest wonder border another further gather weaving planet kitchen
bicycle chess poetry village orchestra astronomy geology painting football sailing teacher parliament
""".split()

_NEUTRAL = "online shop world hub best my city club group point zone daily top live room first".split()
_NAMES = ("{0}-{1}", "{1}{0}", "{1}-{0}", "{0}", "{0}{1}")
_PREFIXES = ("", "www.", "m.", "blog.")
_ENDINGS = ("example.com", "example.net", "example.org")
_PATHS = ("/en/{n}", "/de/{n}/", "/fr/{n}.html", "/es/{n}", "/", "/p/{n}")
_UNWANTED_PATHS = ("/bonus/{n}", "/free-spins", "/click?id={n}", "/track/{n}", "/buy-now/{n}", "/win-prize")
_WANTED_PATHS = ("/about", "/articles/{n}", "/wiki/page-{n}", "/contact.html", "/lessons/{n}", "/opening-hours")


def labelled_urls() -> list[tuple[str, int]]:
    """(url, 1 if unwanted): prefixes, endings and neutral words are spread alike over both labels."""
    found = []
    for subjects, label, own in ((UNWANTED, 1, _UNWANTED_PATHS), (WANTED, 0, _WANTED_PATHS)):
        for i, subject in enumerate(subjects):
            for k, shape in enumerate(_NAMES):
                n = i * len(_NAMES) + k
                name = shape.format(subject, _NEUTRAL[n % len(_NEUTRAL)])
                path = (_PATHS if n % 2 else own)[n // 2 % 6].format(n=37 * n + 5)
                found.append((f"https://{_PREFIXES[n % 4]}{name}.{_ENDINGS[n % 3]}{path}", label))
    return found
