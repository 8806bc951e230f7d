"""Starting vocabulary of the toxicity grammar, in four languages.

Insults found in labelled texts are added to these when the grammar is learned.
"""

INSULTS = """
asshole bastard bitch clown coward creep disgusting dumb fool garbage idiot idiotic imbecile jerk liar loser moron
pathetic pig retard scum sick stupid trash trashy ugly vermin worthless
arschloch dummkopf idioten miststück trottel versager widerlich abschaum dumm schwein
connard crétin imbécile minable ordure salaud stupide dégoûtant idiote pourriture
basura escoria estúpido gilipollas idiota imbécil inútil patético asqueroso
""".split()

THREATS = """
kill hurt destroy beat stab shoot hang burn töten umbringen schlagen vernichten tuer frapper détruire brûler
matar golpear destruir quemar
""".split()

TARGETS = """
you your yours youre he she they him her them du dich dir euch ihr sie tu toi te vous lui eux tú ti usted ustedes ellos
""".split()

NEGATIONS = """
not no never isn't aren't wasn't nicht kein keine nie pas jamais aucun nunca ningún tampoco
""".split()

REPORTS = """
said says wrote quoted claimed called reported sagte schrieb behauptete nannte dit écrit prétend appelé dijo escribió
llamó afirmó
""".split()
