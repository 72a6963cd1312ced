"""Abusive words by language: insults, and words of contempt that are also used harmlessly.

Words that mean something harmless in another of the languages (French "con", English "retard") are left out.
"""

from __future__ import annotations

#: Per language: word endings, insults, words of contempt.
WORDS = {
    "en": (
        "|s",
        "idiot moron imbecile cretin dumbass jackass asshole bastard bitch whore slut cunt motherfucker fucker fucking fuck shithead bullshit shit "
        "scumbag scum dickhead wanker twat dipshit douchebag nitwit halfwit dimwit dunce simpleton faggot nigger retarded idiotic moronic",
        "stupid dumb loser clown pathetic worthless disgusting trash garbage filth filthy vermin parasite freak coward liar fool ugly useless "
        "despicable vile braindead subhuman",
    ),
    "de": (
        "|e|en|er|es|em|s|n",
        "idiot idiotisch trottel depp vollidiot dummkopf schwachkopf arschloch arsch wichser hurensohn hure schlampe fotze scheiße scheiß scheisse "
        "drecksau dreckskerl mistkerl miststück missgeburt spast blödmann vollpfosten schwachsinnig hohlkopf",
        "dumm blöd dämlich versager abschaum erbärmlich widerlich wertlos ekelhaft clown müll lügner feigling ungeziefer parasit nutzlos lächerlich hässlich",
    ),
    "fr": (
        "|s|e|es",
        "idiot imbécile crétin abruti connard connasse salope salaud enculé putain pute merde bâtard débile enfoiré ordure bouffon couillon taré conne "
        "trouduc demeuré",
        "stupide pathétique minable dégoûtant répugnant méprisable déchet clown raté vermine lâche menteur menteuse ridicule pourriture parasite moche",
    ),
    "es": (
        "|s|es",
        "idiota imbécil imbecil estúpido estúpida estupido estupida gilipollas cabrón cabron cabrona pendejo pendeja puta puto mierda hijoputa "
        "subnormal tarado tarada zorra maricón capullo cretino cretina malnacido malnacida",
        "tonto tonta patético patética basura asqueroso asquerosa payaso payasa escoria despreciable miserable fracasado fracasada repugnante "
        "mentiroso mentirosa cobarde inútil ridículo ridícula parásito",
    ),
}
INSULT, CONTEMPT = 1, 2
#: Kind of each word in all its forms; a word that is an insult anywhere counts as one.
KINDS = {
    word + ending: kind
    for kind, place in ((CONTEMPT, 2), (INSULT, 1))
    for language in WORDS.values()
    for word in language[place].split()
    for ending in language[0].split("|")
}
