"""Word lists for detecting personal names and generating synthetic ones."""

from __future__ import annotations

from typing import NamedTuple

GENDERS = {"female": 1, "male": -1}

# Regular expressions for honorifics, by gender.
TITLES = {
    "female": r"(?:Mrs|MRS|Ms|Mme|Mlle|Sra|Srta)\.?|Miss|Frau|Madame|Señora|[Гг]оспожа|[Κκ]υρία",
    "male": r"(?:Mr|MR|Sr)\.?|Herrn?|Monsieur|Señor|[Гг]осподин|[Κκ]ύριος",
    "either": r"(?:Dr|Prof|Mx)\.?",
}

# Lowercase particles that can appear within a name.
PARTICLES = "al bin da de del den der di du la le ten ter van von"

# In the lists below, "_" represents a space. These cues precede a person being greeted or mentioned.
CUES_BEFORE = (
    "ask asked attn author by call called contact dear email hello hey hi invited married meet met "
    "name name_is named regards said says signed sincerely spoke_to spoke_with tell thank thanked "
    "thanks told write_to wrote_to according_to i_am "
    "aunt brother colleague daughter father friend husband mother patient sister son uncle wife "
    "captain coach director doctor judge manager minister officer president professor senator "
    "bonjour cher chère merci danke hallo liebe lieber estimada estimado gracias hola привет"
)

# Weak cues that often precede a name but are also common elsewhere.
CONNECTORS_BEFORE = "and for from or to with avec et mit und con"

# Cues that follow a name, mostly verbs for speech and life events.
CUES_AFTER = (
    "added asked called died explained replied said says thanked told was_born who writes wrote "
    "a_déclaré a_dit fragte sagte schrieb dijo escribió сказал сказала"
)

# Determiners and prepositions that precede things and places rather than people.
NON_PERSON_CUES_BEFORE = (
    "a an at in near our the their this your das dem den der die ein eine im el la le"
)

# Stop words excluded from names even when capitalized, as in a headline or at a sentence start.
FUNCTION_WORDS = (
    "about after all also an and are as at because before both but for from he her here his how "
    "however if in into is it its last later meanwhile my next no not now of on only or our over "
    "please she since some that the their then there these they this those to today tomorrow "
    "unlike was we were what when where which while who why with yes yesterday you your "
    "das der die ein eine mit und les une avec los las una"
)
CALENDAR_WORDS = (
    "monday tuesday wednesday thursday friday saturday sunday "
    "january february march july september october november december"
)

# Keywords that mark a candidate as an organization, a place or the title of a work.
INSTITUTIONS = (
    "agency airport association avenue award bank bridge center centre city college commons "
    "company corp corporation council county department foundation gmbh group hospital hotel inc "
    "institute island journal kingdom league library licence license llc ltd ministry mount museum "
    "national new office policy press project public report republic reserved river road san "
    "school service services society software states street systems team times tower union united "
    "university world"
)

# Suffixes that identify common words even if a small corpus never contains them in lowercase.
COMMON_WORD_SUFFIXES = (
    "able ical ics ing ism ities ity ment ments ness ology ship sion tion tions ture"
)


class NameStyle(NamedTuple):
    """Name data for one script and gender. Word lists are space-separated.

    Attributes:
        given: Common given names.
        surnames: Regular expression that assigns names not listed in ``given`` to this style.
        syllables, given_endings, surname_endings: Components used to generate synthetic names.
    """

    given: str
    surnames: str
    syllables: str
    given_endings: str
    surname_endings: str


_LATIN_SYLLABLES = "ba be ca co da de fa fe ga ha jo ka la le lo ma me mi na no pa ra re ro sa se ta to va"
_CYRILLIC_SYLLABLES = (
    "ба бе ва ве во га да де за ка ко ла ле ма ми на но па ра ро са се та ти фе"
)
_GREEK_SYLLABLES = (
    "βα βε γα δα δη ζα θε κα κο λα λε μα μι να νι πα πε ρα ρο σα στα τα φι χα"
)
_ARMENIAN_SYLLABLES = "բա գա դա զա թա լե կա հա մա մի նա պե ռա սա սե վա տի"

# Keyed by script and gender. Names of unknown gender use the first matching ``surnames`` pattern.
NAME_STYLES = {
    "cyrillic_female": NameStyle(
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        r"^\p{IsCyrillic}.*[ая]$",
        _CYRILLIC_SYLLABLES,
        "лина мила рина слава",
        "вина кова лова рева",
    ),
    "cyrillic_male": NameStyle(
        "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        r"^\p{IsCyrillic}",
        _CYRILLIC_SYLLABLES,
        "дим мир рий слав",
        "вин ков лов рев",
    ),
    "greek_female": NameStyle(
        "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        r"^\p{IsGreek}.*[^ς]$",
        _GREEK_SYLLABLES,
        "λία νίκη ρίνα",
        "δάκη λίδου πούλου",
    ),
    "greek_male": NameStyle(
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        r"^\p{IsGreek}",
        _GREEK_SYLLABLES,
        "λής νίκος ρίας",
        "δάκης λίδης πουλος",
    ),
    "armenian_female": NameStyle(
        "Անահիտ Անի Գայանե Լուսինե Մարիամ Նարինե",
        r"^\p{IsArmenian}.*ուհի$",
        _ARMENIAN_SYLLABLES,
        "նե նուշ րինե",
        "նուհի",
    ),
    "armenian_male": NameStyle(
        "Արամ Արմեն Գագիկ Դավիթ Հայկ Տիգրան",
        r"^\p{IsArmenian}",
        _ARMENIAN_SYLLABLES,
        "րեն շես վիկ",
        "կյան նյան րյան",
    ),
    "latin_female": NameStyle(
        "Alice Amanda Ana Anna Anne Barbara Camille Carmen Catherine Claire Claudia Elena "
        "Elizabeth Emily Emma Fatima Hannah Helen Isabel Isabelle Jane Jennifer Jessica Julia "
        "Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia "
        "Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula",
        "(?:ova|ová|eva|ska)$",
        _LATIN_SYLLABLES,
        "bella lina nette ria",
        "nova rova wska",
    ),
    "latin_male": NameStyle(
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David "
        "François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Luis "
        "Manuel Marco Matthew Michael Michel Miguel Mohammed Nicolas Pablo Paul Peter Philippe "
        "Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang",
        "",
        _LATIN_SYLLABLES,
        "bert mund rick vin",
        "ford ley mann rez ssen ton vier",
    ),
}
