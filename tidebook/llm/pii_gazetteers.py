"""Lowercase word lists for the gazetteer labelers, covering English, Spanish, Portuguese, French and German."""

GIVEN_NAMES = frozenset("""
    adam alexander alice amanda ana andrea andrew anna anne anthony antonio barbara beatriz bob brian camille carlos
    carmen catherine charles christopher claire claudia daniel david elena elizabeth emily emma eric fernando francisco
    françois gabriel george hannah hans helen isabel jacques james jane javier jean jennifer jessica joão john jorge
    josé joseph juan julia julie jürgen karen karl kevin klaus laura linda lisa louis lucas lucía luis manuel margaret
    maria maría marie mark martin mary matthew michael michel miguel monika nancy nicolas olivia pablo patricia paul
    paulo pedro peter philippe pierre rafael richard robert sabine sandra sarah sofia sophie stefan steven susan thomas
    ursula william wolfgang
    """.split())
FAMILY_NAMES = frozenset("""
    almeida anderson bauer becker bernard brown clark costa davis doe dubois dupont durand fernández ferreira fischer
    garcia garcía gomez gómez gonzalez gonzález harris hernandez hernández hoffmann jackson johnson jones laurent lee
    lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller oliveira pereira perez
    pérez robinson rodrigues rodriguez rodríguez sanchez sánchez santos schmidt schneider schulz silva smith souza
    taylor thompson wagner walker weber williams wilson
    """.split())
# Words indicating that a capitalized phrase names an organization, place or thing rather than a person.
IMPERSONAL_WORDS = frozenset("""
    airport avenue bank bridge city college company corporation county foundation general gmbh group hospital hotel inc
    institute island lake library license ltd museum national new park press public river road saint san school square
    station street the united university
    """.split())
STREET_TYPES = frozenset(
    "allee ave avenida avenue blvd boulevard calle court drive lane place rd road rua rue square st street way".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo yandex".split()
)
TOP_LEVEL_DOMAINS = frozenset(
    "br ca com de edu es eu fr gov info io it net nl org pt uk us".split()
)
ROLE_MAILBOXES = frozenset(
    "abuse admin contact help info noreply office postmaster sales support webmaster".split()
)
IBAN_COUNTRIES = frozenset(
    "at be br ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
)
