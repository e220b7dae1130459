"""Word lists in English, French, German and Spanish, one language per line."""

# The most common function words, expected in any natural prose.
STOP_WORDS = """
the of and to a in is that it for was on with as be by this at are from have not or an
de la le et les des en un du une que est pour au qui dans par sur pas avec
der die das und zu den von mit sich für auf ist im nicht dem ein eine als
el los las y se del por una no con su lo para es al
""".split()

# Seed insults. Training on labelled documents adds more terms and adjusts the weights.
INSULTS = """
idiot idiots moron morons imbecile stupid dumb loser losers scum jerk bastard pathetic worthless
crétin connard abruti imbécile salaud ordure
trottel dummkopf arschloch vollidiot abschaum versager
idiota imbécil estúpido estúpida gilipollas escoria
""".split()

# Words that intensify the following insult.
INTENSIFIERS = """
total complete utter absolute fucking damn bloody
sale gros pauvre
verdammter blöder totaler
maldito maldita puto
""".split()

# Verbs of violence.
VIOLENCE = """
kill murder hurt stab strangle torture
tuer frapper égorger étrangler
töten umbringen erwürgen abstechen
matar apuñalar estrangular golpear
""".split()

# Words that express the speaker's intent.
INTENTS = """
will i'll we'll gonna going shall want wanna
vais allons veux
werde werden
voy vamos quiero
""".split()

# Second-person forms.
TARGETS = """
you your you're yourself yourselves
tu te toi vous t'es
du dich dir euch
tú eres usted sois
""".split()

NEGATIONS = """
not no never nobody isn't aren't wasn't weren't don't doesn't won't wouldn't
pas jamais aucun
nicht kein keine nie niemals
nunca jamás ningún
""".split()

# Verbs that introduce reported speech.
REPORTING = """
said says told called wrote writes claimed claims shouted quoted reported
dit disait écrit traité
sagte sagt schrieb nannte
dijo dice escribió llamó
""".split()

# Contrastive conjunctions that end reported speech.
CONTRASTS = """
but however yet
mais pourtant
aber sondern doch
pero sino
""".split()
