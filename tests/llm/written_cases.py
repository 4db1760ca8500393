"""Handwritten texts annotated with [names] and {phone numbers}. All are fictional test data.

`DEV_CASES` was used during model development. `HELD_OUT_CASES` is for evaluation only: never tune the model, its
lexicon or its grammar to fit one of those texts.
"""

import re

DEV_CASES = """
we asked Mr. [O'Brien] about it
we asked Mr. [SMITH] about it
we asked Dr. [van der Berg] about it
[John Smith] signed the lease on Tuesday and moved in a week later.
Patient [Maria Garcia] was admitted with chest pain. [Garcia] reports no allergies.
Let me know if anything is unclear.¶¶Best regards, [Alice Johnson]
From: [Peter Novak]¶Subject: Quarterly Figures
Dear Customer, your parcel has shipped. Our Customer Service desk is open daily.
Dear Team, the office is closed on Friday. The Team lunch moves to Monday.
File Name: Report¶The Report covers three quarters.
write to support@acme.example or ask Support about Acme pricing
hello, my name is [john smith] and i cannot log in
Mr. [Kowalski] lives next door, and we often dine with the [Kowalskis].
The train from Manchester to Birmingham was cancelled because of flooding.
Microsoft said on Monday that Windows would get an update.
She studied at Stanford University before moving to Baker Street.
Hi [Tomasz],¶could you send the slides? Thanks,¶[Ngozi]
"We are delighted," said [Oluwaseun Adeyemi], who leads the project.
You can call me at {555-0142} after six.
Order number 4471 0092 was dispatched on 2021-03-14 and weighs 2.5 kg.
Tel.: {030 5550123}, Fax: {030 5550124}
The request took 250 ms. Retries are disabled by default.
I will mark the bill as paid, and the manager may grant a refund.
Sehr geehrte Frau [Lindqvist], vielen Dank für Ihre Nachricht.
The Quick Start Guide explains Advanced Network Settings.
[Sarah Whitlock] and her brother [Daniel] run the bakery. [Whitlock]'s bread sells out by noon.
Written by [Anika R. Deshpande]¶Last updated March 2020
Our office can be reached on {(202) 555-0187} during business hours.
"""

HELD_OUT_CASES = """
The inquest heard that Mrs [Abernathy] had left the house shortly after nine.
Prof. [de la Fuente] will hold office hours on Wednesday instead of Thursday.
Please forward the invoice to Ms. [McAllister] in accounts.
ATTENTION: MR [FOTHERINGAY] HAS BEEN MOVED TO WARD FOUR
[Emily Thornquist] joined the firm in 2014, and [Thornquist] has led its tax practice ever since.
According to [David Okonkwo], the bridge will reopen in spring.
The defendant, [Lucian Petrescu], pleaded not guilty. [Petrescu] was released on bail.
Nurse [Halloran] changed the dressing and noted no swelling.
To: [Beatrix Oyelaran]¶Cc: [Tom Vasquez]¶Subject: Budget Review
I look forward to hearing from you.¶¶Yours sincerely,¶[Gwendolyn Marsh-Pryce]
Hey [Siobhan], are we still on for tomorrow?
hi there, my name is [priya sharma] and my card was declined
just had lunch with [kevin murphy], he says the deal is off
Dr. [Horvath] retired last year, but the [Horvaths] still come to every concert.
Pan [Wisniewski] wrote first; later Mrs. [Wisniewska] sent the documents.
Questions go to ottoline.fairweather@example.org. [Fairweather] usually answers within a day.
[Rachel Lindgren], 47, of Duluth, was treated for minor injuries.
The award went to [Hiroshi Tanaka] and [Elena Marchetti] for their work on batteries.
After the match, coach [Bartolomeo Quaranta] praised his defenders.
[Zephyrine Okafor] told reporters that the talks had stalled.
When [Michael] came home, the lights were already off.
It was [Thaddeus] who found the key under the mat.
Applicant name: [Rosalind Achterberg]¶Date of birth: 04/11/1988¶Phone: {020 7946 0321}
Reviewed-by: [Stefan Brandvold]
Bonjour Madame [Lefebvre], votre commande est prête.
El señor [Etxeberria] llegará mañana a las diez.
Gestern hat Herr [Großkopf] angerufen und nach dem Termin gefragt.
Text or call {415-555-0133} if you find the dog.
My mobile is {07700 900412}, but I rarely answer before noon.
For bookings ring {0161 496 0754}.
Dear Hiring Committee, I am writing to apply for the advertised post.
Dear Valued Subscriber, your plan renews on 1 July.
Hello World is the first program that most people write.
Product Name: Thermostat¶Model: Vega Plus¶Serial number: 5520 119834
From: Accounts Payable¶To: All Staff¶Subject: New Expense Policy
Kind regards,¶The Billing Department
Contact sales@globex.example, since Sales handles every Globex contract.
The European Central Bank raised rates again in September.
We drove from San Francisco to Los Angeles along the Pacific Coast Highway.
Toyota said it would recall 120 000 vehicles built between 2017 and 2019.
Install Python and Docker, then open the Control Panel and choose System Settings.
The patient was stable overnight and the doctor said she could go home.
Don't miss the last bus; the driver will not wait.
Turn left on Jefferson Avenue and park behind the Wilson Library.
Invoice 2023-0457 totals 1,249.00 and is due in 30 days.
The brown fox and the young king walked up the green hill.
Chapter Three: Rivers, Lakes and Coastal Waters
ISBN 978-3-16-148410-0 was printed in 2004 with 352 pages.
"""


def parse_annotated_cases(
    annotated_text: str,
) -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Parse each line into (text, entity spans), stripping the markup and replacing ¶ with a newline."""
    cases = []
    for line in annotated_text.strip().splitlines():
        matches = enumerate(re.finditer(r"\[.*?\]|\{.*?\}", line))
        entity_types = {"[": "name", "{": "phone"}
        spans = {
            (
                entity_types[match[0][0]],
                match.start() - 2 * index,
                match.end() - 2 * index - 2,
            )
            for index, match in matches
        }
        cases.append((re.sub(r"[][{}]", "", line).replace("¶", "\n"), spans))
    return cases
