"""Word lists that hint at personal data; any of them can be extended."""

# Words before a password, key or token.
SECRET_WORDS = ["password", "passwd", "pwd", "passphrase", "passcode", "token", "secret", "key", "apikey", "api_key", "credential",
                "credentials", "bearer", "authorization", "passwort", "contraseña", "mot de passe"]

# Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = """
Alan Albert Alejandro Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Bernd
Brian Carla Carlos Carmen Caroline Catherine Charles Charlotte Chloe Christian Christine Christopher Claire Claudia Daniel David Deborah
Diego Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Ethan Fatima Felix Fernando Francisco Frank Gabriel George Gregory Hannah
Hans Heinz Helen Henry Isabel Isabella Jack Jacob James Jan Jane Javier Jean Jennifer Jessica Joan John Jonathan Jorge Jose José Joseph
Juan Julia Julie Jürgen Karen Karl Katherine Kevin Klaus Laura Lea Linda Lisa Louis Lucas Lucia Luis Manuel Margaret Maria María Marie
Mark Martin Mary Matthew Melissa Michael Michelle Miguel Mohammed Monika Nancy Nathalie Nicholas Nicole Olivia Oscar Pablo Patricia Paul
Pedro Peter Petra Philip Pierre Rachel Rebecca Richard Robert Rosa Ruth Ryan Sabine Samuel Sandra Sara Sarah Sophie Stefan Stephanie
Stephen Steven Susan Susanne Thomas Timothy Ursula Victor Victoria Walter William Wolfgang
""".split()

# Last words of capitalised phrases that start like a name but mean a place or an organisation.
THING_WORDS = """
Street Avenue Road River Lake Island Bay Mountain Mountains Park Square Bridge Airport Station University College School Hospital Church
Cathedral Museum Institute Foundation Company Inc Ltd Corporation Group Award Prize Cup County City Day
""".split()

# Large cities, as they stand in postal addresses.
CITIES = """
Amsterdam Atlanta Austin Barcelona Berlin Birmingham Boston Bremen Brisbane Brussels Chicago Cologne Dallas Denver Detroit Dresden Dublin
Düsseldorf Edinburgh Frankfurt Geneva Glasgow Hamburg Hannover Houston Köln Leeds Leipzig Liverpool London Lyon Madrid Manchester
Marseille Melbourne Miami Montreal München Munich Nantes Nice Paris Philadelphia Phoenix Portland Seattle Sevilla Stuttgart Sydney
Toronto Toulouse Valencia Vancouver Vienna Washington Wien Zürich
""".split()
