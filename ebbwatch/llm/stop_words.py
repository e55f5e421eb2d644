"""Stop words for English, French, German and Spanish."""

_ENGLISH = """
    a about after all also an and any are as at be been but by can could did do for from had has
    have he her his how i if in into is it its more my no not of on one or our out she so some than
    that the their them then there these they this to up was we were what when which who will with
    would you your
"""
_FRENCH = """
    à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne
    nous on ou par pas plus pour que qui sa se ses son sont sur un une vous
"""
_GERMAN = """
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat
    ich im in ist mit nach nicht noch oder sich sie sind und von war wie wir wird zu zum zur
"""
_SPANISH = """
    a al como con de del el en es esta este ha la las le lo los más me no o para pero por que se si
    sin son su sus un una y ya
"""

STOP_WORDS = frozenset((_ENGLISH + _FRENCH + _GERMAN + _SPANISH).split())
