"""Multilingual prose samples of one synthetic short story, as ``{language: (script, text)}``."""

SAMPLE_TEXTS = {
    "ru": (
        "Cyrillic",
        """Утром мы вышли из деревни и долго шли вдоль реки, пока не увидели старый мост. За мостом начинался лес,
в котором было тихо и прохладно. Учитель рассказывал нам о птицах, а дети собирали ягоды и грибы. К вечеру погода
изменилась, пошёл сильный дождь, и нам пришлось вернуться домой раньше, чем мы хотели. Дома нас ждал горячий чай.""",
    ),
    "el": (
        "Greek",
        """Το πρωί φύγαμε από το χωριό και περπατήσαμε πολλή ώρα δίπλα στο ποτάμι, ώσπου είδαμε την παλιά γέφυρα. Πίσω
από τη γέφυρα άρχιζε ένα δάσος, ήσυχο και δροσερό. Ο δάσκαλος μας μιλούσε για τα πουλιά, ενώ τα παιδιά μάζευαν μούρα
και μανιτάρια. Το βράδυ ο καιρός άλλαξε, έπιασε δυνατή βροχή και γυρίσαμε νωρίς. Στο σπίτι μας περίμενε ζεστό τσάι.""",
    ),
    "ar": (
        "Arabic",
        """في الصباح خرجنا من القرية ومشينا طويلا على ضفة النهر حتى رأينا الجسر القديم. وخلف الجسر كانت تبدأ غابة
هادئة وباردة. كان المعلم يحدثنا عن الطيور بينما كان الأطفال يجمعون التوت والفطر. وفي المساء تغير الطقس ونزل مطر غزير،
فاضطررنا إلى العودة قبل الوقت الذي كنا نريده. وفي البيت كان ينتظرنا شاي ساخن وخبز طازج.""",
    ),
    "fa": (
        "Arabic",
        """صبح از روستا بیرون رفتیم و مدت زیادی در کنار رودخانه راه رفتیم تا پل قدیمی را دیدیم. پشت پل جنگلی آرام و
خنک آغاز می‌شد. معلم برای ما از پرندگان می‌گفت و بچه‌ها توت و قارچ جمع می‌کردند. نزدیک غروب هوا عوض شد، باران تندی
گرفت و مجبور شدیم زودتر برگردیم. در خانه چای داغ در انتظار ما بود.""",
    ),
    "ur": (
        "Arabic",
        """صبح ہم گاؤں سے نکلے اور دیر تک دریا کے کنارے چلتے رہے، یہاں تک کہ ہمیں پرانا پل نظر آیا۔ پل کے پیچھے ایک
خاموش اور ٹھنڈا جنگل شروع ہوتا تھا۔ استاد ہمیں پرندوں کے بارے میں بتا رہے تھے اور بچے پھل جمع کر رہے تھے۔ شام کو موسم
بدل گیا، تیز بارش ہونے لگی اور ہمیں جلدی واپس آنا پڑا۔ گھر میں گرم چائے تیار تھی۔""",
    ),
    "he": (
        "Hebrew",
        """בבוקר יצאנו מן הכפר והלכנו זמן רב לאורך הנהר, עד שראינו את הגשר הישן. מאחורי הגשר התחיל יער שקט וקריר.
המורה סיפר לנו על הציפורים, והילדים אספו פירות יער ופטריות. לקראת ערב מזג האוויר השתנה, ירד גשם חזק, ונאלצנו לחזור
מוקדם יותר ממה שרצינו. בבית חיכו לנו תה חם ולחם טרי, וכולם ישבו יחד סביב השולחן הגדול.""",
    ),
    "ko": (
        "CJK",
        """아침에 우리는 마을을 떠나 오래된 다리가 보일 때까지 강을 따라 한참 걸었다. 다리 너머에는 조용하고 서늘한
숲이 있었다. 선생님은 우리에게 새에 대해 이야기해 주셨고 아이들은 열매와 버섯을 모았다. 저녁이 되자 날씨가 바뀌어
비가 세차게 내렸고 우리는 생각보다 일찍 돌아와야 했다. 집에서는 따뜻한 차와 갓 구운 빵이 우리를 기다리고 있었다.
모두 큰 식탁에 둘러앉아 밤이 깊을 때까지 이야기를 나누었다.""",
    ),
    "zh": (
        "CJK",
        """早晨我们离开村子，沿着河走了很久，才看见那座旧桥。桥的后面是一片安静而凉爽的树林。老师给我们讲鸟的故事，
孩子们采集野果和蘑菇。傍晚天气变了，下起了大雨，我们只好提前回家。家里已经准备好了热茶和新鲜的面包。""",
    ),
    "ja": (
        "CJK",
        """朝、私たちは村を出て、古い橋が見えるまで川沿いを長く歩いた。橋の向こうには静かで涼しい森が広がっていた。
先生は鳥の話をしてくれ、子どもたちは木の実やきのこを集めた。夕方には天気が変わって強い雨が降り、早く帰ることになった。""",
    ),
    "hi": (
        "other",
        """सुबह हम गाँव से निकले और देर तक नदी के किनारे चलते रहे, जब तक हमें पुराना पुल दिखाई नहीं दिया। पुल के पीछे एक
शांत और ठंडा जंगल शुरू होता था। शिक्षक हमें पक्षियों के बारे में बता रहे थे और बच्चे फल इकट्ठा कर रहे थे। शाम को मौसम बदल
गया, तेज़ बारिश होने लगी और हमें जल्दी लौटना पड़ा। घर पर गरम चाय तैयार थी।""",
    ),
    "th": (
        "other",
        """ตอนเช้าเราออกจากหมู่บ้านและเดินเลียบแม่น้ำอยู่นาน จนกระทั่งเห็นสะพานเก่า หลังสะพานเป็นป่าที่เงียบและเย็นสบาย
ครูเล่าเรื่องนกให้เราฟัง ส่วนเด็กเก็บผลไม้และเห็ด ตอนเย็นอากาศเปลี่ยน ฝนตกหนัก เราจึงต้องกลับบ้านเร็วกว่าที่คิด""",
    ),
    "vi": (
        "Latin",
        """Buổi sáng chúng tôi rời làng và đi rất lâu dọc theo bờ sông cho đến khi nhìn thấy cây cầu cũ. Phía sau cầu
là một khu rừng yên tĩnh và mát mẻ. Thầy giáo kể cho chúng tôi nghe về các loài chim, còn bọn trẻ hái quả và nấm. Đến
chiều thời tiết thay đổi, trời đổ mưa lớn nên chúng tôi phải trở về sớm hơn dự định.""",
    ),
    "tr": (
        "Latin",
        """Sabah köyden çıktık ve eski köprüyü görene kadar nehir boyunca uzun süre yürüdük. Köprünün arkasında sessiz
ve serin bir orman başlıyordu. Öğretmen bize kuşları anlatırken çocuklar meyve ve mantar topladı. Akşama doğru hava
değişti, şiddetli bir yağmur başladı ve istediğimizden daha erken dönmek zorunda kaldık. Evde bizi sıcak çay ve taze
ekmek bekliyordu.""",
    ),
    "pl": (
        "Latin",
        """Rano wyszliśmy ze wsi i długo szliśmy wzdłuż rzeki, aż zobaczyliśmy stary most. Za mostem zaczynał się las,
w którym było cicho i chłodno. Nauczyciel opowiadał nam o ptakach, a dzieci zbierały jagody i grzyby. Pod wieczór
pogoda się zmieniła, spadł ulewny deszcz i musieliśmy wrócić wcześniej, niż chcieliśmy. W domu czekała herbata.""",
    ),
}
