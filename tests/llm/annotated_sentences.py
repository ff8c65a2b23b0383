"""Hand-labelled sentences for evaluating the PII classifier. All addresses, numbers and keys are synthetic.

Ground-truth spans are marked ``«kind|value»``. None is confirmed by format validation, so all go to the classifier.
"""

import re

ANNOTATED_SENTENCES = """
my password is «secret|hunter2x9» but please keep that quiet
I changed the password to «secret|Maple7Street» yesterday.
The wifi password was «secret|guest2019».
DB_PASSWORD=«secret|s3cr3tPass»
{"user": "ann", "password": "«secret|blue42fish!»"}
Passwort: «secret|Sommer2021»
password=«secret|sunshine»
export API_KEY=«secret|9f8e7d6c5b4a39281706f5e4d3c2b1a0»
Authorization: Bearer «secret|eyJ0eXAi9OiJKV1QiLCJhbGci7OiJIUzI1»
Use the token «secret|Zx81kLm02PqRs93TuVw47Ab» for the staging site.
client_secret: «secret|q7Wd-1xPz_8LkM3nB5vC»
It leaked as «secret|ghp_a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8» in the log.
reach me at «phone|4155550132»
You can call our office on «phone|415-555-0178» between nine and five.
Her mobile is «phone|07700 900123».
Tel. «phone|030 5550 1234»
Questions? «phone|(312) 555-0199»
Fax: «phone|212.555.0147»
If it rains, phone Tom on «phone|555-0162».
Write down «phone|6175550111», that is where I can be had.
Téléphone : «phone|01 99 00 12 34»
His social security number is «ssn|219-09-9999».
SSN: «ssn|457 55 5462»
The form lists «ssn|987-65-4320» under the applicant's name.
taxpayer id «ssn|123450987»
Wire the deposit to «iban|GB82 WEST 1234 5698 7654 32» by Friday.
IBAN: «iban|NL91ABNA0417164300»
Mein Konto lautet «iban|AT61 1904 3002 3457 3201».
Use account «iban|DE00 1234 5678 9012 3456 78» instead.
He typed his Visa as «card|4012 8888 8888 1882» and it bounced.
card number «card|5500-0000-0000-0005»
The old card was «card|4222222222222».
Blocked «ip|2001:db8:0:1:1:1:1:1» after three failed logins.
The router answers on «ip|fe80::1ff:fe23:4567:890a».
ping «ip|2001:0db8:85a3:0000:0000:8a2e:0370:7334»
Mail «email|jane.doe [at] example [dot] org» for a copy.
I am «email|tom(at)example.net» these days.
The key: understanding what people need.
Key takeaway: Windows11 works.
The secret: consistency over many years.
Her secret is patience, and plenty of butter.
Answer key: chapter12 has the solutions.
Key feature: Bluetooth5 support.
A token of thanks: chocolates for everybody.
The password is incorrect, please try again.
Password: required
Your password was changed on Monday.
Forgot your password? Instructions: settings page, second tab.
password = getpass()
api_key = os.environ["SERVICE_KEY"]
token: YOUR_TOKEN_GOES_HERE
key=lambda item: item.weight
Primary key: customer_id
sort key: created_at, descending
Model: iPhone15 in midnight blue.
Status: resolved after the second attempt.
Encoding: UTF-16LE with a byte order mark.
Vitamin: B12-complex, once a day.
Source: https://www.example.org/reports/2021/summary.html
See the-best-hiking-trails-of-2023 on our blog.
The file is quarterly_report_2022_final on the shared drive.
The photo was taken at 2024:10:12:08:30:15 according to the camera.
He finished in 2:08:44, a personal best.
Mix cement, sand and gravel 1:2:4.
Timecode 01:23:45:12 is where the scene starts.
Read John 3:16 and then 12:1:5 of the commentary.
Invoice 4401928374 is due on 2023-11-30.
Your order number is 112-555-0147.
The population grew to 125 836 021 by 2020.
It happened at 1718000000 in Unix time.
The budget was 4 500 000 euros in 2019-2020.
Light travels 299792458 metres a second.
Serial 5521-8834-0192-7765 is printed on the back.
ISBN 978-0-306-40615-7 is the second edition.
Flight LH1234 leaves at 14:35 on 12.03.2024.
The sha is e3b0c44298fc1c149afbf4c8996fb92427ae41e4.
Request 123e4567-e89b-12d3-a456-426614174000 timed out.
Coordinates 48.858370, 2.294481 mark the tower.
The winning numbers were 04 11 23 35 42.
Call it 1000000 reasons to stay.
The lease runs 2021-2024 at 1250.00 a month.
Part DE12 ABCD 3456 7890 is out of stock.
Postal code 94103-1234 covers that block.
Update to build 10.0.22621.1702 first.
Login as admin, password «secret|Winter2024!», then change it.
smtp_pwd = '«secret|mail4you77»'
Our passphrase is «secret|maple9river3» until May.
X-Api-Key: «secret|4c1d9e0b7a2f48c6953e1b0d»
The secret «secret|Kq3Vb8Zt1Xn6Rw0Lp5Yc2Hd7» signs every cookie.
Dial «phone|8005550123» and ask for Maria.
Lost dog! Cell: «phone|(646) 555-0108»
Tickets from the box office, «phone|020 7946 0958».
The clerk copied «ssn|321-54-9876» onto the wrong form.
Rent goes to «iban|BE68 5390 0754 7034» on the first.
Paid by Mastercard «card|5105 1051 0510 5101», declined twice.
DNS is «ip|2001:db8:4860::8888» on this network.
Send drafts to «email|editor [at] example.com», please.
The key: preparation, preparation, preparation.
Trade secret: fermentation at low temperature.
Key stage: Year10 and above.
Each token: lowercase, stemmed, and counted.
The password is case-sensitive and expires monthly.
password: ********
secret_key = settings.SECRET_KEY
MAX_TOKENS=DEFAULT_CONTEXT_LENGTH
Processor: Ryzen7-5800X with stock cooler.
Colour: #a1b2c3 on white.
Doors open 18:30:00, last entry 21:45:00.
Scores were 6:4:7:5 over four rounds.
Ticket 20240611 was closed as a duplicate.
The comet passed at 149597870 km.
Turnover rose from 12.450.000 to 13.900.000.
Pages 1123-1147 of volume 88 cover it.
Tracking shows 9400 1000 0000 0000 0000 00 as delivered.
"""

_ANNOTATION_PATTERN = re.compile(r"«(\w+)\|(.+?)»")


def parse_annotations() -> dict[str, set[tuple[str, str]]]:
    """Map each sentence, with its markup stripped, to its ground-truth ``(kind, value)`` spans."""
    return {
        _ANNOTATION_PATTERN.sub(r"\2", line): set(_ANNOTATION_PATTERN.findall(line))
        for line in ANNOTATED_SENTENCES.strip().splitlines()
    }
