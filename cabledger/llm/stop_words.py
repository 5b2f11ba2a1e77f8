"""Stop words: function words that are frequent in prose but rare in navigation menus."""

ENGLISH = """a about an and are as at be been but by can for from had has have he her his i if
in is it its not of on or she so that the their there they this to was we were which who will
with you"""

FRENCH = """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne
nous on ou par pas plus pour que qui sa se ses son sont sur un une vous"""

GERMAN = """aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es
für hat ich im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu"""

SPANISH = """a al como con de del el en es esta este fue ha la las le lo los más no o para pero
por que se si sin sobre son su sus un una y ya"""

STOP_WORDS = frozenset(" ".join([ENGLISH, FRENCH, GERMAN, SPANISH]).split())
